-- uses: archived_locations, archived_observations
WITH firsts AS (
    SELECT * FROM archived_locations WHERE station IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY station ORDER BY source_file, line_no)
)
SELECT observed_at::DATE AS period_start, local_id AS location_id, f.latitude, f.longitude,
       f.elevation, f.timezone, f.timezone_abbreviation, avg(temperature) AS avg_temperature,
       coalesce(sum(precipitation), 0) AS total_precipitation, 'day' AS period_level
FROM firsts f JOIN archived_observations USING (source_file, local_id)
WHERE f.elevation IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
