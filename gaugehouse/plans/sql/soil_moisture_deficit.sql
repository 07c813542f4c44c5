-- uses: screened_readings
WITH RECURSIVE days AS (
    SELECT station, period_start, radians(min(latitude)) AS north,
           min(temperature) AS low, max(temperature) AS high,
           coalesce(sum(precipitation), 0) AS rain
    FROM screened_readings WHERE abs(latitude) <= 90 GROUP BY ALL
), losses AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY period_start) AS step,
           2 * pi() * dayofyear(period_start) / 365 AS season,
           0.409 * sin(season - 1.39) AS tilt,
           acos(greatest(-1, least(1, -tan(north) * tan(tilt)))) AS sunset,
           15.335 * (1 + 0.033 * cos(season))
               * (sunset * sin(north) * sin(tilt) + cos(north) * cos(tilt) * sin(sunset)) AS sun,
           0.0023 * sun * greatest((low + high) / 2 + 17.8, 0) * sqrt(high - low) AS loss
    FROM days
), soil AS (
    SELECT DISTINCT station, 0::BIGINT AS step, 0::DOUBLE AS deficit FROM losses
    UNION ALL
    SELECT l.station, l.step, greatest(deficit + coalesce(loss, 0) - rain, 0)
    FROM soil s JOIN losses l ON s.station = l.station AND s.step + 1 = l.step
)
SELECT station AS raw_location_hash, period_start, rain AS total_precipitation,
       loss AS evapotranspiration, deficit
FROM losses JOIN soil USING (station, step)
