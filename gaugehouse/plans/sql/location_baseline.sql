-- uses: current_days
SELECT location_id, count(period_start) AS n_days, count(temperature) AS n_temperatures,
       avg(temperature) AS location_temp_mean,
       CASE WHEN stddev_samp(temperature) >= 1e-9 THEN stddev_samp(temperature) END
           AS location_temp_std
FROM locations LEFT JOIN current_days USING (location_id) GROUP BY location_id
