-- The exports' readings per station and day.
-- uses: export_readings
SELECT station, period_start, count(*) AS n_readings, count(DISTINCT source_file) AS n_files,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, coalesce(sum(precipitation), 0) AS total_precipitation
FROM export_readings GROUP BY station, period_start
