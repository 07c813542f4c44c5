-- The last written row of each location and date, with non-finite measures as null.
SELECT location_id, period_start,
       CASE WHEN isfinite(avg_temperature) THEN avg_temperature END AS temperature,
       CASE WHEN isfinite(total_precipitation) THEN total_precipitation END AS precipitation
FROM climate_metrics
WHERE period_level = 'day' AND aggregation_window IS NULL
QUALIFY metric_id = max(metric_id) OVER (PARTITION BY location_id, period_start)
