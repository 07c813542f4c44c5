-- uses: archived_locations
WITH deliveries AS (
    SELECT station, received_at,
           struct_pack(elevation, timezone, timezone_abbreviation) AS attributes
    FROM archived_locations WHERE station IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY station, received_at ORDER BY source_file, line_no)
), marked AS (
    SELECT *, attributes IS DISTINCT FROM
              lag(attributes) OVER (PARTITION BY station ORDER BY received_at) AS is_change
    FROM deliveries
), versions AS (
    SELECT station, version_no, attributes, min(received_at) AS valid_from, count(*) AS n_deliveries
    FROM (SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY station ORDER BY received_at)
                    AS version_no FROM marked)
    GROUP BY ALL
)
SELECT station AS raw_location_hash, version_no, attributes.*, valid_from,
       lead(valid_from) OVER (PARTITION BY station ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, n_deliveries
FROM versions
