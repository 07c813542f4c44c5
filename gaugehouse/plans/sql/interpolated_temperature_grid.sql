-- uses: current_days, placed_locations
WITH grid_rows AS (
    SELECT *, unnest(range(-359, 360)) / 4 AS grid_latitude FROM placed_locations
), grid_points AS (
    SELECT *, unnest(range(-720, 720)) / 4 AS grid_longitude
    FROM grid_rows WHERE abs(grid_latitude - latitude) < 1
), distances AS (
    SELECT location_id, grid_latitude, grid_longitude,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(grid_latitude - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(grid_latitude))
                 * pow(sin(radians(grid_longitude - longitude) / 2), 2)))) AS km
    FROM grid_points
), months AS (
    SELECT location_id, date_trunc('month', period_start)::DATE AS month_start,
           avg(temperature) AS mean
    FROM current_days WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT grid_latitude, grid_longitude, month_start AS period_start, count(*) AS n_locations,
       sum(mean / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS avg_temperature,
       min(km) AS nearest_km
FROM distances JOIN months USING (location_id) WHERE km <= 30 GROUP BY ALL
