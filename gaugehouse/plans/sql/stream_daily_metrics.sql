-- uses: readings
SELECT station AS raw_location_hash, period_start, count(*) FILTER (is_final) AS n_readings,
       count(*) FILTER (NOT is_final) AS n_replaced,
       avg(temperature) FILTER (is_final) AS avg_temperature,
       min(temperature) FILTER (is_final) AS min_temperature,
       max(temperature) FILTER (is_final) AS max_temperature,
       coalesce(sum(precipitation) FILTER (is_final), 0) AS total_precipitation
FROM readings GROUP BY ALL
