-- The archived observation rows, typed, with the station row that each belongs to.
-- uses: archived_locations
WITH numbers AS (
    SELECT *, list_transform(
        [location_id, temperature_2m, precipitation, relative_humidity_2m, wind_speed_10m],
        lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS n
    FROM observation_rows
), typed AS (
    SELECT source_file, line_no, received_at,
           CASE WHEN n[1] = floor(n[1]) AND abs(n[1]) < pow(2, 53) THEN n[1]::BIGINT END
               AS local_id,
           try_cast(regexp_extract(time_text,
               '^ *(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)(Z|[+-]\d\d:\d\d)? *$', 1)
               AS TIMESTAMP) AS observed_at,
           n[2] AS temperature, n[3] AS precipitation, n[4] AS humidity, n[5] AS wind
    FROM numbers
), owners AS (
    SELECT * FROM archived_locations
    WHERE station IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY source_file, local_id)
        AND (local_id IS NOT NULL OR count(*) OVER (PARTITION BY source_file) = 1)
)
SELECT t.*, o.station, o.latitude, o.longitude, o.elevation, o.timezone, o.utc_offset
FROM typed t
LEFT JOIN owners o ON t.source_file = o.source_file AND t.local_id IS NOT DISTINCT FROM o.local_id
