-- uses: current_days, placed_locations, location_pairs
WITH around AS (
    SELECT p.location_id, period_start, count(temperature) AS n, median(temperature) AS middle
    FROM location_pairs p JOIN current_days d ON p.neighbour_id = d.location_id
    WHERE distance_km <= 50 GROUP BY ALL
)
SELECT location_id, period_start, temperature AS avg_temperature, coalesce(n, 0) AS n_neighbours,
       middle AS neighbour_median, temperature - middle AS temperature_difference,
       n_neighbours >= 3 AND round(abs(temperature - middle), 6) > 8 AS is_suspect
FROM current_days JOIN placed_locations USING (location_id)
LEFT JOIN around USING (location_id, period_start)
WHERE temperature IS NOT NULL
