-- uses: readings
WITH hours AS (
    SELECT station, period_start, hour(observed_at) AS hour_no, avg(temperature) AS temperature
    FROM readings WHERE is_final AND temperature BETWEEN -90 AND 60 GROUP BY ALL
), screened AS (
    SELECT station, period_start, avg(temperature) AS avg_temperature,
           count(DISTINCT hour_no // 6) AS n_quarters
    FROM hours GROUP BY ALL
)
SELECT station AS raw_location_hash, period_start, avg(temperature) AS plain_temperature,
       coalesce(sum(precipitation), 0) AS plain_precipitation,
       count(*) FILTER (is_final) AS n_final,
       count(*) FILTER (is_final AND temperature NOT BETWEEN -90 AND 60)
           + count(*) FILTER (is_final AND precipitation < 0) AS n_blanked,
       avg_temperature,
       coalesce(sum(precipitation) FILTER (is_final AND precipitation >= 0), 0)
           AS total_precipitation,
       coalesce(n_quarters, 0) = 4 AS is_complete
FROM readings LEFT JOIN screened USING (station, period_start) GROUP BY ALL
