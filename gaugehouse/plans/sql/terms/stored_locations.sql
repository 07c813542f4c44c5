-- The warehouse id of each station.
SELECT sha1(printf('%.6f:%.6f', latitude + 0.0, longitude + 0.0)) AS station,
       min(location_id) AS location_id
FROM locations
GROUP BY station
