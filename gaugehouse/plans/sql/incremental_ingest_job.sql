-- uses: export_days
SELECT station AS raw_location_hash, period_start, n_readings, n_files, avg_temperature,
       total_precipitation
FROM export_days
