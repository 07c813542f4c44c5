-- Every location with the site that chains of steps up to 1 km join it to.
-- uses: location_pairs
WITH RECURSIVE links AS (
    SELECT location_id, neighbour_id FROM location_pairs WHERE distance_km <= 1
), reached (origin, location_id) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT origin, neighbour_id FROM reached JOIN links USING (location_id)
)
SELECT origin AS location_id, min(r.location_id) AS site_id, count(*) AS n_members,
       (SELECT count(*) FROM links l WHERE l.location_id = origin) AS n_links
FROM reached r GROUP BY origin
