-- uses: current_days
SELECT location_id, period_start, temperature AS avg_temperature,
       median(temperature) OVER season AS baseline_median,
       mad(temperature) OVER season AS baseline_mad,
       if(baseline_mad < 1e-9, 0, (temperature - baseline_median) / (1.4826 * baseline_mad))
           AS robust_score,
       round(abs(robust_score), 9) >= 2.5 AS is_temperature_anomaly
FROM current_days WHERE temperature IS NOT NULL
WINDOW season AS (PARTITION BY location_id, month(period_start))
