-- Every header field with its normalised name and the role that it wins.
-- uses: numbered_lines
WITH roles (section, role, candidates) AS (VALUES
    ('location', 'id', ['location_id', 'station_id']),
    ('location', 'latitude', ['latitude', 'lat']),
    ('location', 'longitude', ['longitude', 'lon', 'lng']),
    ('location', 'elevation', ['elevation', 'elev_m', 'elev']),
    ('location', 'timezone', ['timezone', 'tz']),
    ('location', 'timezone_abbreviation',
        ['timezone_abbreviation', 'tz_abbreviation', 'tz_abbrev']),
    ('observation', 'id', ['location_id', 'station_id']),
    ('observation', 'time', ['time', 'timestamp']),
    ('observation', 'temperature', ['temperature_2m', 'temperature_2m_degc', 'temperature']),
    ('observation', 'precipitation', ['precipitation', 'precipitation_mm'])
), headers AS (
    SELECT source_file, section, generate_subscripts(fields, 1)::INTEGER AS place,
           unnest(fields) AS header_text
    FROM numbered_lines WHERE line = header_line AND section IS NOT NULL
), named AS (
    SELECT *, replace(replace(translate(trim(lower(header_text), ' '), ' /()', '__'),
                              '°', 'deg'), '%', 'pct') AS name
    FROM headers
)
SELECT n.*, place = min(place) OVER (PARTITION BY source_file, n.section, name) AS is_leftmost,
       CASE WHEN 1 = row_number() OVER (PARTITION BY source_file, n.section, r.role
                                        ORDER BY list_position(candidates, name), place)
            THEN r.role END AS role
FROM named n LEFT JOIN roles r ON n.section = r.section AND list_contains(r.candidates, n.name)
