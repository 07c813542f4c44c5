-- uses: readings
SELECT DISTINCT station AS raw_location_hash, observed_at, temperature + 0.0 AS temperature,
       precipitation + 0.0 AS precipitation
FROM readings
