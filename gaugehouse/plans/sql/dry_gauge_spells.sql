-- uses: current_days, placed_locations
WITH cells AS (
    SELECT location_id, [floor((6371 * part + 6371) / 40) FOR part IN [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))]] AS cell
    FROM placed_locations
), surroundings AS (
    SELECT a.location_id, period_start, avg(precipitation) AS around
    FROM cells a
    JOIN cells b ON a.location_id <> b.location_id AND list_distance(a.cell, b.cell) < 2
    JOIN current_days d ON b.location_id = d.location_id
    GROUP BY ALL
), days AS (
    SELECT *, max(period_start) FILTER (precipitation <> 0)
                  OVER (PARTITION BY location_id ORDER BY period_start) AS last_catch
    FROM current_days LEFT JOIN surroundings USING (location_id, period_start)
)
SELECT location_id, min(period_start) AS first_day, max(period_start) AS last_day,
       count(*) AS n_days, count(*) FILTER (round(around, 6) >= 1) AS n_wet_days_around,
       sum(around) AS precipitation_around
FROM days WHERE precipitation = 0
GROUP BY location_id, last_catch HAVING n_wet_days_around >= 3
