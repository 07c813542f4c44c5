-- uses: numbered_lines, header_fields
WITH sizes AS (
    SELECT source_file AS file_path, count(*) AS n_lines, min(separator) AS separator,
           count(*) FILTER (section = 'location' AND line > header_line) AS n_locations,
           count(*) FILTER (section = 'observation' AND line > header_line) AS n_observations,
           min(line) FILTER (section = 'observation') - 1 AS preamble_lines
    FROM numbered_lines GROUP BY source_file
), filled AS (
    SELECT source_file AS file_path, count(*) FILTER (role = 'time') AS n_times,
           count(*) FILTER (role IN ('temperature', 'precipitation')) AS n_measures
    FROM header_fields GROUP BY source_file
)
SELECT file_path,
       CASE WHEN contains(file_path, '/') OR NOT ends_with(file_path, '.csv') THEN 'ignored'
            WHEN n_lines IS NULL THEN 'empty'
            WHEN separator IS NULL THEN 'no_separator'
            WHEN n_locations = 0 THEN 'no_locations'
            WHEN preamble_lines IS NULL THEN 'no_observation_header'
            WHEN n_times = 0 THEN 'no_time'
            WHEN n_measures = 0 THEN 'no_measure'
            WHEN n_observations = 0 THEN 'no_rows' ELSE 'ok' END AS status,
       coalesce(n_locations, 0) AS n_location_rows,
       coalesce(n_observations, 0) AS n_observation_rows, preamble_lines
FROM export_files LEFT JOIN sizes USING (file_path) LEFT JOIN filled USING (file_path)
