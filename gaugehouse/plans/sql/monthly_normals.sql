-- uses: current_days
SELECT location_id, month(period_start)::INTEGER AS month_no, count(temperature) AS n_temperatures,
       avg(temperature) AS mean_temperature, quantile_cont(temperature, 0.1) AS p10_temperature,
       median(temperature) AS median_temperature,
       quantile_cont(temperature, 0.9) AS p90_temperature,
       avg(precipitation) AS mean_daily_precipitation,
       avg((precipitation >= 1)::INTEGER) AS wet_day_share
FROM current_days GROUP BY ALL
