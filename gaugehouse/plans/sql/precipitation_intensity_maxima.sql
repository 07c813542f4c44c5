-- uses: screened_readings
WITH hours AS (
    SELECT station, date_trunc('hour', observed_at) AS hour, sum(precipitation) AS amount
    FROM screened_readings WHERE precipitation > 0 GROUP BY ALL
), runs AS (
    SELECT a.station AS raw_location_hash, date_trunc('month', a.hour)::DATE AS period_start,
           duration_hours, round(sum(b.amount), 6) AS total_precipitation,
           a.hour + INTERVAL 1 HOUR AS ended_at
    FROM (SELECT *, unnest([1, 3, 6, 24]) AS duration_hours FROM hours) a
    JOIN hours b ON a.station = b.station
                AND date_diff('hour', b.hour, a.hour) BETWEEN 0 AND duration_hours - 1
    GROUP BY ALL
)
SELECT * FROM runs
QUALIFY 1 = row_number() OVER (PARTITION BY raw_location_hash, period_start, duration_hours
                               ORDER BY total_precipitation DESC, ended_at)
