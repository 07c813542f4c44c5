-- uses: export_observations
WITH days AS (
    SELECT local_id AS location_id, period_start, avg(temperature) AS avg_temperature,
           max(temperature) AS max_temperature, min(temperature) AS min_temperature,
           coalesce(sum(precipitation), 0) AS total_precipitation
    FROM export_observations WHERE local_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT location_id, avg(avg_temperature) AS mean, stddev_samp(avg_temperature) AS deviation
    FROM days GROUP BY location_id
)
SELECT days.*, mean AS location_temp_mean,
       CASE WHEN deviation >= 1e-9 THEN deviation END AS location_temp_std,
       coalesce((avg_temperature - mean) / location_temp_std, 0) AS temperature_zscore,
       abs(temperature_zscore) >= 2.5 AS is_temperature_anomaly
FROM days JOIN baselines USING (location_id)
