-- uses: export_days
WITH baselines AS (
    SELECT station, avg(avg_temperature) AS mean, stddev_samp(avg_temperature) AS deviation
    FROM export_days GROUP BY station
)
SELECT station AS raw_location_hash, period_start, avg_temperature, max_temperature,
       min_temperature, total_precipitation, mean AS location_temp_mean,
       CASE WHEN deviation >= 1e-9 THEN deviation END AS location_temp_std,
       coalesce((avg_temperature - mean) / location_temp_std, 0) AS temperature_zscore,
       abs(temperature_zscore) >= 2.5 AS is_temperature_anomaly
FROM export_days JOIN baselines USING (station)
