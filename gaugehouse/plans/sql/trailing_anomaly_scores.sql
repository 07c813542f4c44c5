-- uses: current_days
SELECT d.location_id, d.period_start, d.temperature AS avg_temperature,
       count(b.temperature) AS n_baseline,
       CASE WHEN n_baseline >= 10 THEN avg(b.temperature) END AS baseline_mean,
       CASE WHEN n_baseline >= 10 AND stddev_samp(b.temperature) >= 1e-9
            THEN stddev_samp(b.temperature) END AS baseline_std,
       coalesce((d.temperature - baseline_mean) / baseline_std, 0) AS temperature_zscore,
       abs(temperature_zscore) >= 2.5 AS is_temperature_anomaly
FROM current_days d LEFT JOIN current_days b
  ON d.location_id = b.location_id
      AND b.period_start BETWEEN d.period_start - 30 AND d.period_start - 1
GROUP BY d.location_id, d.period_start, d.temperature
