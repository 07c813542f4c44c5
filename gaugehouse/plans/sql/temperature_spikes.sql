-- uses: readings
SELECT station AS raw_location_hash, observed_at, temperature, 'spike' AS reason,
       lag(temperature) OVER series AS previous_temperature,
       lead(temperature) OVER series AS next_temperature, source_file, line_no
FROM readings WHERE is_final AND temperature BETWEEN -90 AND 60
WINDOW series AS (PARTITION BY station ORDER BY observed_at)
QUALIFY observed_at - lag(observed_at) OVER series <= INTERVAL 3 HOUR
    AND lead(observed_at) OVER series - observed_at <= INTERVAL 3 HOUR
    AND (round(temperature - greatest(previous_temperature, next_temperature), 6) > 10
         OR round(least(previous_temperature, next_temperature) - temperature, 6) > 10)
UNION ALL
SELECT station, observed_at, temperature, 'out_of_range', NULL, NULL, source_file, line_no
FROM readings WHERE is_final AND temperature NOT BETWEEN -90 AND 60
