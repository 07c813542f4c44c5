-- uses: seasonal_days, location_pairs
SELECT p.location_id, neighbour_id, distance_km, count(*) AS n_days,
       CASE WHEN stddev_samp(a.departure) >= 1e-9 AND stddev_samp(b.departure) >= 1e-9
            THEN corr(a.departure, b.departure) END AS correlation
FROM location_pairs p
JOIN seasonal_days a ON p.location_id = a.location_id
JOIN seasonal_days b ON p.neighbour_id = b.location_id AND a.period_start = b.period_start
WHERE p.location_id < neighbour_id AND distance_km <= 50 AND a.departure + b.departure IS NOT NULL
GROUP BY ALL HAVING n_days >= 30
