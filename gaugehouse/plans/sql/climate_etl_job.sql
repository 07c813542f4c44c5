-- uses: stored_locations, export_locations, export_readings, export_days
WITH given AS (
    SELECT * FROM export_locations LEFT JOIN stored_locations USING (station) WHERE is_first
), merged AS (
    SELECT *, 'untouched' AS action, NULL AS station FROM locations
    ANTI JOIN given USING (location_id)
    UNION ALL
    SELECT location_id, l.latitude, l.longitude, g.elevation, g.timezone, g.timezone_abbreviation,
           station, 'updated', station
    FROM locations l JOIN given g USING (location_id)
    UNION ALL
    SELECT (SELECT coalesce(max(location_id), 0) FROM locations)
               + row_number() OVER (ORDER BY source_file, line),
           latitude, longitude, elevation, timezone, timezone_abbreviation, station, 'inserted',
           station
    FROM given WHERE location_id IS NULL
), raw AS (
    SELECT location_id, observed_at FROM raw_climate
    UNION ALL
    SELECT location_id, observed_at FROM export_readings JOIN merged USING (station)
)
SELECT m.* EXCLUDE (station),
       (SELECT count(*) FROM export_days d WHERE d.station = m.station) AS staging_rows,
       (SELECT count(*) FROM raw r WHERE r.location_id = m.location_id) AS raw_rows,
       (SELECT max(observed_at) FROM raw r WHERE r.location_id = m.location_id) AS last_observed_at
FROM merged m
