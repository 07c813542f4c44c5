-- The exports' location rows, typed; is_first marks the row that describes its station.
-- uses: export_cells
WITH typed AS (
    SELECT source_file, line,
           max(whole) FILTER (role = 'id') AS local_id,
           max(number) FILTER (role = 'latitude') AS latitude,
           max(number) FILTER (role = 'longitude') AS longitude,
           max(number) FILTER (role = 'elevation') AS elevation,
           max(whole) FILTER (name = 'utc_offset_seconds' AND is_leftmost) AS utc_offset_seconds,
           max(cell) FILTER (role = 'timezone') AS timezone,
           max(cell) FILTER (role = 'timezone_abbreviation') AS timezone_abbreviation,
           sha1(printf('%.6f:%.6f', latitude + 0.0, longitude + 0.0)) AS station
    FROM export_cells WHERE section = 'location' GROUP BY source_file, line
)
SELECT *, station IS NOT NULL
          AND 1 = row_number() OVER (PARTITION BY station ORDER BY source_file, line) AS is_first
FROM typed
