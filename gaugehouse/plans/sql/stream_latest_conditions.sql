-- uses: readings
SELECT station AS raw_location_hash, count(*) AS n_readings, max(observed_at) AS last_observed_at,
       last(temperature ORDER BY observed_at, received_at, source_file, line_no)
           FILTER (temperature IS NOT NULL) AS last_temperature,
       max(observed_at) FILTER (temperature IS NOT NULL) AS temperature_observed_at,
       max(observed_at) < (SELECT max(observed_at) FROM readings) - INTERVAL 48 HOUR AS is_silent
FROM readings GROUP BY station
