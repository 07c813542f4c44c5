-- uses: export_locations, export_days
SELECT period_start, local_id AS location_id, latitude, longitude, elevation, timezone,
       timezone_abbreviation, avg_temperature, total_precipitation, 'day' AS period_level
FROM export_days JOIN export_locations USING (station)
WHERE is_first
