-- The haversine distance from each placed location to each other one.
-- uses: placed_locations
SELECT a.location_id, b.location_id AS neighbour_id,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km,
       b.elevation - a.elevation AS rise
FROM placed_locations a JOIN placed_locations b ON a.location_id <> b.location_id
