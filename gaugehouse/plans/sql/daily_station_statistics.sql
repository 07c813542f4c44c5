-- uses: readings
SELECT station AS raw_location_hash, period_start, count(*) AS n_readings,
       count(temperature) AS n_temperatures, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       coalesce(sum(precipitation), 0) AS total_precipitation
FROM readings GROUP BY ALL
