-- uses: archived_observations
SELECT observed_at::DATE AS period_start, count(*) AS n_rows, avg(temperature) AS avg_temperature,
       coalesce(sum(precipitation), 0) AS total_precipitation, 'day' AS period_level
FROM archived_observations WHERE observed_at IS NOT NULL GROUP BY period_start
