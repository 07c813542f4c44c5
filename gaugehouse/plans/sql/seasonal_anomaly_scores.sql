-- uses: seasonal_days
SELECT location_id, period_start, temperature AS avg_temperature, n_baseline, baseline_mean,
       baseline_std, score AS temperature_zscore, kind IS NOT NULL AS is_temperature_anomaly
FROM seasonal_days
