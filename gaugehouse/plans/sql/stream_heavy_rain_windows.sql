-- uses: readings
SELECT station AS raw_location_hash, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS n_readings, sum(precipitation) AS total_precipitation,
       max(precipitation) AS peak_precipitation
FROM (
    SELECT station, precipitation,
           time_bucket(INTERVAL 6 HOUR, observed_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM readings WHERE precipitation IS NOT NULL
)
GROUP BY station, window_start HAVING round(total_precipitation, 6) >= 20
