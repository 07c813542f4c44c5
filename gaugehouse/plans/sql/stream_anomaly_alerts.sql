SELECT metric_id, location_id, period_start, avg_temperature, count(*) OVER earlier AS n_baseline,
       avg(avg_temperature) OVER earlier AS baseline_mean,
       stddev_samp(avg_temperature) OVER earlier AS baseline_std,
       (avg_temperature - baseline_mean) / nullif(baseline_std, 0) AS temperature_zscore
FROM climate_metrics
WHERE period_level = 'day' AND aggregation_window IS NULL AND isfinite(avg_temperature)
WINDOW earlier AS (PARTITION BY location_id ORDER BY created_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY n_baseline >= 30 AND baseline_std >= 1e-9 AND abs(temperature_zscore) >= 2.5
