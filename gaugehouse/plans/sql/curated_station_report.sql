-- uses: current_days
WITH labelled AS (
    SELECT location_id, printf('%.3f, %.3f', latitude + 0.0, longitude + 0.0) AS location_label,
           count(*) OVER (PARTITION BY location_label) AS n_sharing_label
    FROM locations WHERE isfinite(latitude) AND isfinite(longitude)
)
SELECT labelled.*, count(period_start) AS n_daily_rows, min(period_start) AS first_day,
       max(period_start) AS last_day, last(temperature ORDER BY period_start) AS last_temperature,
       last(precipitation ORDER BY period_start) AS last_precipitation
FROM labelled LEFT JOIN current_days USING (location_id) GROUP BY ALL
