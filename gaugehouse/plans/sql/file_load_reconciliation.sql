-- uses: readings, stored_locations
WITH located AS (
    SELECT source_file, location_id, observed_at FROM readings
    LEFT JOIN stored_locations USING (station)
), counted (source_file, kind) AS (
    SELECT source_file, 'location' FROM station_rows
    UNION ALL SELECT source_file, 'observation' FROM observation_rows
    UNION ALL SELECT source_file, 'reading' FROM located
    UNION ALL SELECT source_file, 'raw' FROM raw_climate
    UNION ALL SELECT source_file, 'not loaded'
              FROM located ANTI JOIN raw_climate USING (source_file, location_id, observed_at)
    UNION ALL SELECT source_file, 'raw only'
              FROM raw_climate ANTI JOIN located USING (source_file, location_id, observed_at)
)
SELECT source_file, count(*) FILTER (kind = 'location') AS n_location_rows,
       count(*) FILTER (kind = 'observation') AS n_observation_rows,
       count(*) FILTER (kind = 'reading') AS n_readings,
       count(*) FILTER (kind = 'raw') AS n_raw_rows,
       count(*) FILTER (kind = 'not loaded') AS n_not_loaded,
       count(*) FILTER (kind = 'raw only') AS n_raw_only
FROM counted GROUP BY source_file
