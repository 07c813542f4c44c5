-- uses: reportable_rows
SELECT location_label,
       row_number() OVER (
           PARTITION BY location_label ORDER BY period_start, latitude, longitude,
           temperature NULLS FIRST, precipitation NULLS FIRST, period_level) AS series_position,
       count(*) OVER (PARTITION BY location_label) + 1 - series_position AS newest_position,
       period_start, period_level, latitude, longitude, temperature AS avg_temperature,
       precipitation AS total_precipitation
FROM reportable_rows
