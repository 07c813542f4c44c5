-- uses: seasonal_days, placed_locations
SELECT period_start, sum(n)::BIGINT AS n_locations, count(*) AS n_cells,
       sum(weight * summed / n) / sum(weight) AS weighted_anomaly,
       sum(summed) / sum(n) AS plain_anomaly
FROM (
    SELECT period_start, cos(radians(region_latitude + 2.5)) AS weight, count(*) AS n,
           sum(departure) AS summed
    FROM seasonal_days JOIN placed_locations USING (location_id) WHERE departure IS NOT NULL
    GROUP BY period_start, region_latitude, region_longitude
)
GROUP BY period_start
