-- uses: seasonal_days, location_pairs
WITH nearest AS (
    SELECT *, pow(greatest(distance_km, 1), -2) AS weight FROM location_pairs
    QUALIFY 3 >= row_number() OVER (PARTITION BY location_id
                                    ORDER BY round(distance_km, 6), neighbour_id)
), estimates AS (
    SELECT a.location_id, a.period_start, a.departure,
           sum(weight * b.departure) / sum(weight) AS estimate
    FROM nearest p
    JOIN seasonal_days a ON p.location_id = a.location_id
    JOIN seasonal_days b ON p.neighbour_id = b.location_id AND a.period_start = b.period_start
    WHERE a.departure + b.departure IS NOT NULL GROUP BY ALL
)
SELECT location_id, count(estimate) AS n_days, sqrt(avg(pow(departure - estimate, 2))) AS rmse,
       sqrt(avg(pow(departure, 2))) AS rmse_without
FROM (SELECT DISTINCT location_id FROM seasonal_days WHERE departure IS NOT NULL)
LEFT JOIN estimates USING (location_id) GROUP BY location_id
