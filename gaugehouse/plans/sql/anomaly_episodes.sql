-- uses: seasonal_days
SELECT location_id, min(period_start) AS first_day, max(period_start) AS last_day, kind,
       count(*) AS n_days, arg_max(score, abs(score)) AS peak_zscore,
       avg(temperature) AS mean_temperature
FROM (
    SELECT *, period_start
              - row_number() OVER (PARTITION BY location_id, kind ORDER BY period_start)::INTEGER
                  AS run
    FROM seasonal_days WHERE kind IS NOT NULL
)
GROUP BY location_id, kind, run HAVING n_days >= 2
