-- The archived location rows, typed. Those with a station are the station rows.
SELECT source_file, line_no, received_at,
       CASE WHEN n[1] = floor(n[1]) AND abs(n[1]) < pow(2, 53) THEN n[1]::BIGINT END AS local_id,
       n[2] AS latitude, n[3] AS longitude, n[4] AS elevation,
       CASE WHEN n[5] = floor(n[5]) AND abs(n[5]) < pow(2, 53) THEN n[5]::BIGINT END AS utc_offset,
       nullif(timezone, '') AS timezone, nullif(timezone_abbreviation, '') AS timezone_abbreviation,
       sha1(printf('%.6f:%.6f', n[2] + 0.0, n[3] + 0.0)) AS station
FROM (
    SELECT *, list_transform(
        [location_id, latitude, longitude, elevation, utc_offset_seconds],
        lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS n
    FROM station_rows
)
