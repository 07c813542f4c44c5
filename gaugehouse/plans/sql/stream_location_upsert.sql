-- Without location_id, whose new values depend on the batches.
-- uses: archived_locations, stored_locations
WITH given AS (
    SELECT station, location_id,
           first(struct_pack(latitude, longitude) ORDER BY received_at, source_file, line_no)
               AS earliest,
           first(struct_pack(elevation, timezone, timezone_abbreviation)
                 ORDER BY received_at DESC, source_file, line_no) AS latest,
           count(*) AS n_station_rows, max(received_at) AS last_received_at
    FROM archived_locations LEFT JOIN stored_locations USING (station)
    WHERE station IS NOT NULL GROUP BY station, location_id
)
SELECT location_id AS previous_id, coalesce(l.latitude, earliest.latitude) AS latitude,
       coalesce(l.longitude, earliest.longitude) AS longitude, latest.*,
       station AS raw_location_hash, n_station_rows, last_received_at
FROM given LEFT JOIN locations l USING (location_id)
UNION ALL
SELECT *, 0, NULL FROM locations ANTI JOIN given USING (location_id)
