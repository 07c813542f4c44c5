-- uses: location_pairs
SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY round(distance_km, 6),
           neighbour_id)::INTEGER
           AS rank_no,
       neighbour_id, distance_km, CASE WHEN isfinite(rise) THEN rise END AS elevation_difference
FROM location_pairs QUALIFY rank_no <= 3
