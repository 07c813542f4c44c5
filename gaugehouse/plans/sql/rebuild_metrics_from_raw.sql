-- uses: raw_measures
SELECT location_id, observed_at::DATE AS period_start, latitude, longitude, count(*) AS n_readings,
       avg(temperature) AS avg_temperature, coalesce(sum(precipitation), 0) AS total_precipitation,
       'day' AS period_level
FROM (
    SELECT * FROM raw_measures
    QUALIFY created_at = max(created_at) OVER (PARTITION BY source_file, location_id, observed_at)
) LEFT JOIN locations USING (location_id)
GROUP BY ALL
