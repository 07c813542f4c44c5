-- uses: archived_observations, stored_locations
SELECT source_file, line_no, local_id, observed_at, temperature, precipitation,
       station AS raw_location_hash, latitude, longitude, elevation, timezone, location_id
FROM archived_observations LEFT JOIN stored_locations USING (station)
