-- uses: current_days, placed_locations
SELECT floor(latitude)::INTEGER AS cell_latitude, floor(longitude)::INTEGER AS cell_longitude,
       period_start, count(*) AS n_locations, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(precipitation) AS mean_precipitation
FROM current_days JOIN placed_locations USING (location_id) GROUP BY ALL
