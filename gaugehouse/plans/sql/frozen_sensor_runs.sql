-- uses: readings
WITH marked AS (
    SELECT station, observed_at, temperature,
           temperature = lag(temperature) OVER series
           AND observed_at - lag(observed_at) OVER series <= INTERVAL 6 HOUR AS goes_on
    FROM readings WHERE is_final AND temperature IS NOT NULL
    WINDOW series AS (PARTITION BY station ORDER BY observed_at)
)
SELECT station AS raw_location_hash, min(observed_at) AS run_start, max(observed_at) AS run_end,
       temperature + 0.0 AS temperature, count(*) AS n_readings
FROM (SELECT *,
             count(*) FILTER (NOT goes_on) OVER (PARTITION BY station ORDER BY observed_at) AS run
      FROM marked)
GROUP BY station, run, temperature
HAVING n_readings >= 6 AND run_end - run_start >= INTERVAL 12 HOUR
