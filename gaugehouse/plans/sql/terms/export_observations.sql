-- The exports' observation rows, typed, with the station row that each belongs to.
-- uses: export_cells, export_locations
WITH typed AS (
    SELECT source_file, line,
           max(whole) FILTER (role = 'id') AS local_id,
           max(cell) FILTER (role = 'time') AS time_text,
           try_cast(regexp_extract(time_text,
               '^ *(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)(Z|[+-]\d\d:\d\d)? *$', 1)
               AS TIMESTAMP) AS observed_at,
           max(number) FILTER (role = 'temperature') AS temperature,
           max(number) FILTER (role = 'precipitation') AS precipitation,
           coalesce(string_agg(name || '=' || cell, ';' ORDER BY name)
                    FILTER (role IS NULL AND is_leftmost), '') AS other_fields
    FROM export_cells WHERE section = 'observation' GROUP BY source_file, line
), owners AS (
    SELECT * FROM export_locations
    WHERE station IS NOT NULL
    QUALIFY line = min(line) OVER (PARTITION BY source_file, local_id)
        AND (local_id IS NOT NULL OR count(*) OVER (PARTITION BY source_file) = 1)
)
SELECT t.*, t.observed_at::DATE AS period_start, o.station, o.line AS station_line
FROM typed t
LEFT JOIN owners o ON t.source_file = o.source_file AND t.local_id IS NOT DISTINCT FROM o.local_id
