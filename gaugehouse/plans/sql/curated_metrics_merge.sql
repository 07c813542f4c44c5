-- Without metric_id, whose new values are not fixed.
-- uses: stored_locations
WITH kept AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(avg_temperature) THEN avg_temperature END AS avg_temperature,
        CASE WHEN isfinite(total_precipitation) THEN total_precipitation END AS total_precipitation)
    FROM climate_metrics
    QUALIFY metric_id = max(metric_id)
        OVER (PARTITION BY location_id, period_start, period_level, aggregation_window)
), staged AS (
    SELECT l.location_id, period_start, period_level,
           CASE WHEN isfinite(avg_temperature) THEN avg_temperature END AS temperature,
           CASE WHEN isfinite(total_precipitation) THEN total_precipitation END AS precipitation
    FROM climate_metrics_staging s
    JOIN stored_locations l ON station = sha1(printf('%.6f:%.6f', latitude + 0.0, longitude + 0.0))
    WHERE isfinite(latitude) AND isfinite(longitude)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY l.location_id, period_start, period_level
        ORDER BY s.location_id NULLS LAST, temperature NULLS LAST, precipitation NULLS LAST)
)
SELECT metric_id AS previous_metric_id, coalesce(k.location_id, s.location_id) AS location_id,
       coalesce(k.period_start, s.period_start) AS period_start,
       coalesce(k.period_level, s.period_level) AS period_level, aggregation_window,
       if(s.location_id IS NULL, k.avg_temperature, temperature) AS avg_temperature,
       if(s.location_id IS NULL, k.total_precipitation, precipitation) AS total_precipitation,
       CASE WHEN metric_id IS NULL THEN 'inserted' WHEN s.location_id IS NULL THEN 'untouched'
            WHEN (k.avg_temperature, k.total_precipitation)
                IS DISTINCT FROM (temperature, precipitation)
                THEN 'updated' ELSE 'unchanged' END AS action
FROM kept k FULL JOIN staged s
  ON k.location_id = s.location_id AND k.period_start = s.period_start
 AND k.period_level = s.period_level AND k.aggregation_window IS NULL
