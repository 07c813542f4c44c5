-- uses: current_days
WITH known AS (
    SELECT * FROM current_days WHERE temperature IS NOT NULL
), calendar AS (
    SELECT location_id,
           unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 DAY))::DATE
               AS one_day
    FROM known GROUP BY location_id
), framed AS (
    SELECT c.*, b.temperature AS before, a.temperature AS after,
           one_day - b.period_start AS step, a.period_start - b.period_start AS width
    FROM calendar c
    ASOF JOIN known b ON c.location_id = b.location_id AND one_day >= b.period_start
    ASOF JOIN known a ON c.location_id = a.location_id AND one_day <= a.period_start
)
SELECT location_id, one_day AS period_start,
       CASE WHEN width = 0 THEN before
            WHEN width <= 8 THEN before + (after - before) * step / width END AS avg_temperature,
       CASE WHEN width = 0 THEN 'observed' WHEN width <= 8 THEN 'interpolated' ELSE 'unfilled' END
           AS origin,
       greatest(width - 1, 0) AS gap_days
FROM framed
