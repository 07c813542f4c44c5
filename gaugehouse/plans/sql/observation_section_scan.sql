-- uses: export_observations
SELECT source_file, local_id AS location_id, time_text, observed_at, temperature, precipitation,
       other_fields
FROM export_observations
