-- The staged rows with coordinates, labelled, with non-finite measures as null.
SELECT printf('%.3f, %.3f', latitude + 0.0, longitude + 0.0) AS location_label,
       period_start, period_level, latitude, longitude,
       CASE WHEN isfinite(avg_temperature) THEN avg_temperature END AS temperature,
       CASE WHEN isfinite(total_precipitation) THEN total_precipitation END AS precipitation
FROM climate_metrics_staging
WHERE isfinite(latitude) AND isfinite(longitude)
