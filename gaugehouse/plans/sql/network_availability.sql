-- uses: readings
WITH reported AS (
    SELECT DISTINCT station, date_trunc('hour', observed_at) AS hour, 1 AS n FROM readings
), served AS (
    SELECT station, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM reported GROUP BY station
), states AS (
    SELECT hour, count(n) OVER (PARTITION BY station ORDER BY hour ROWS 5 PRECEDING) = 0 AS silent
    FROM served LEFT JOIN reported USING (station, hour)
    UNION ALL
    SELECT hour + INTERVAL 1 HOUR, NULL FROM reported
), counts AS (
    SELECT hour AS hour_start, count(silent) AS n_in_service, count(*) FILTER (silent) AS n_silent
    FROM states GROUP BY hour
)
SELECT * FROM counts
QUALIFY [n_in_service, n_silent]
    IS DISTINCT FROM lag([n_in_service, n_silent]) OVER (ORDER BY hour_start)
