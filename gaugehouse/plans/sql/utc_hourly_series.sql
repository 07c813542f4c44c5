-- uses: readings
SELECT station AS raw_location_hash,
       date_trunc('hour', observed_at - to_seconds(utc_offset)) AS hour_start_utc,
       count(*) AS n_readings, avg(temperature) AS avg_temperature,
       coalesce(sum(precipitation), 0) AS total_precipitation
FROM readings WHERE is_final AND abs(utc_offset) <= 64800 GROUP BY ALL
