-- uses: reportable_rows
SELECT location_label, dense_rank() OVER (ORDER BY location_label) AS label_position,
       count(*) OVER (PARTITION BY location_label) AS n_daily_rows, period_start AS last_day,
       temperature AS last_temperature, precipitation AS last_precipitation,
       printf('%.1f °C', temperature + 0.0) AS temperature_text,
       printf('%.1f мм', precipitation + 0.0) AS precipitation_text
FROM reportable_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_label ORDER BY period_start DESC, latitude DESC, longitude DESC,
    temperature DESC NULLS LAST, precipitation DESC NULLS LAST)
