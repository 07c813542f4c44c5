-- uses: archived_locations, stored_locations
WITH given AS (
    SELECT * FROM archived_locations LEFT JOIN stored_locations USING (station)
    WHERE station IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY station ORDER BY source_file, line_no)
)
SELECT location_id, location_id AS previous_id, * EXCLUDE (location_id), 'untouched' AS action
FROM locations ANTI JOIN given USING (location_id)
UNION ALL
SELECT location_id, location_id, l.latitude, l.longitude, g.elevation, g.timezone,
       g.timezone_abbreviation, station,
       if((l.elevation, l.timezone, l.timezone_abbreviation, l.raw_location_hash) IS DISTINCT FROM
          (g.elevation, g.timezone, g.timezone_abbreviation, station), 'updated', 'unchanged')
FROM locations l JOIN given g USING (location_id)
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM locations)
           + row_number() OVER (ORDER BY source_file, line_no),
       NULL, latitude, longitude, elevation, timezone, timezone_abbreviation, station, 'inserted'
FROM given WHERE location_id IS NULL
