-- uses: raw_measures
WITH wet AS (
    SELECT location_id, observed_at, max(precipitation) AS amount,
           observed_at - lag(observed_at) OVER (PARTITION BY location_id ORDER BY observed_at)
               > INTERVAL 6 HOUR AS is_break
    FROM raw_measures WHERE precipitation > 0 GROUP BY location_id, observed_at
)
SELECT location_id, min(observed_at) AS event_start, max(observed_at) AS event_end,
       count(*) AS n_wet_times, sum(amount) AS total_precipitation,
       max(amount) AS peak_precipitation
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY location_id ORDER BY observed_at)
                AS event_no FROM wet)
GROUP BY location_id, event_no
