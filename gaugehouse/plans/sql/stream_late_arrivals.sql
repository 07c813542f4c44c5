-- uses: readings
SELECT station AS raw_location_hash, received_at::DATE AS received_day, count(*) AS n_readings,
       count(*) FILTER (behind > 86400) AS n_late,
       max(behind) FILTER (behind > 86400) AS max_late_seconds
FROM (
    SELECT station, received_at, date_diff('second', observed_at, max(observed_at) OVER (
        PARTITION BY station ORDER BY received_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS behind
    FROM readings
)
GROUP BY ALL
