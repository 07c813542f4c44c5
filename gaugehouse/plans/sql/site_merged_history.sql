-- uses: current_days, sites
SELECT site_id, period_start, count(*) AS n_locations,
       any_value(temperature ORDER BY location_id) AS avg_temperature,
       any_value(precipitation ORDER BY location_id) AS total_precipitation,
       min(location_id) FILTER (temperature IS NOT NULL) AS temperature_location_id,
       max(temperature) - min(temperature) AS temperature_spread
FROM current_days JOIN sites USING (location_id) GROUP BY ALL
