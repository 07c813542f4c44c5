-- Without the id and the payload's text, whose values are not fixed.
-- uses: export_readings, export_cells
WITH fields AS (
    SELECT r.source_file, r.line, c.section, name, role, cell, number, whole
    FROM export_readings r JOIN export_cells c USING (source_file, line) WHERE is_leftmost
    UNION ALL
    SELECT r.source_file, r.line, c.section, name, role, cell, number, whole
    FROM export_readings r
    JOIN export_cells c ON r.source_file = c.source_file AND r.station_line = c.line
    WHERE is_leftmost
), winners AS (
    SELECT * FROM fields QUALIFY section = max(section) OVER (PARTITION BY source_file, line, name)
), payloads AS (
    SELECT source_file, line, string_agg(name, ',' ORDER BY name) AS payload_members
    FROM winners
    WHERE CASE WHEN role IN ('temperature', 'precipitation') THEN number IS NOT NULL
               WHEN name = 'utc_offset_seconds' THEN whole IS NOT NULL
               ELSE coalesce(role, 'time') = 'time' AND cell IS NOT NULL END
    GROUP BY source_file, line
)
SELECT source_file, station AS raw_location_hash, observed_at, payload_members, temperature,
       precipitation
FROM export_readings JOIN payloads USING (source_file, line)
