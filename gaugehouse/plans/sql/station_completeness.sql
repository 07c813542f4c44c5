-- uses: readings
WITH steps AS (
    SELECT station, date_diff('second', lag(observed_at)
               OVER (PARTITION BY station ORDER BY observed_at), observed_at) AS step
    FROM readings WHERE is_final
), usual AS (
    SELECT station, first(step ORDER BY n DESC, step) AS step_seconds
    FROM (SELECT station, step, count(step) AS n FROM steps GROUP BY ALL) GROUP BY station
), slotted AS (
    SELECT *, coalesce(date_diff('second', min(observed_at) OVER (PARTITION BY station),
                                 observed_at)
                       // step_seconds, 0) AS slot
    FROM readings JOIN usual USING (station)
)
SELECT station AS raw_location_hash, count(*) AS n_readings, count(DISTINCT observed_at) AS n_times,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at, step_seconds,
       max(slot) + 1 AS n_slots, count(DISTINCT slot) FILTER (temperature IS NOT NULL) AS n_filled,
       n_filled / n_slots AS completeness
FROM slotted GROUP BY station, step_seconds
