-- The locations on the globe, with their five-degree region.
SELECT *, least(floor(latitude / 5) * 5, 85)::INTEGER AS region_latitude,
       if(longitude = 180, -180, floor(longitude / 5) * 5)::INTEGER AS region_longitude
FROM locations
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
