-- uses: readings
SELECT station AS raw_location_hash, hour_no, count(*) AS n_days,
       avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_relative_humidity, avg(wind) AS avg_wind_speed
FROM (
    SELECT station, period_start, hour(observed_at)::INTEGER AS hour_no,
           avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind) AS wind
    FROM readings GROUP BY ALL
)
GROUP BY ALL
