-- uses: readings
SELECT station AS raw_location_hash, observed_at, count(*) AS n_readings,
       count(DISTINCT source_file) AS n_files, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, min(precipitation) AS min_precipitation,
       max(precipitation) AS max_precipitation, max(source_file) FILTER (is_final) AS final_file
FROM readings GROUP BY station, observed_at
HAVING count(DISTINCT temperature) > 1 OR count(DISTINCT precipitation) > 1
