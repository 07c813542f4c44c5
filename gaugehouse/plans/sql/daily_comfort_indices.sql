-- uses: screened_readings
SELECT station AS raw_location_hash, period_start, count(*) AS n_readings,
       avg(243.04 * exponent / (17.625 - exponent)) AS avg_dew_point,
       min(apparent) AS min_apparent_temperature, max(apparent) AS max_apparent_temperature,
       min(13.12 + 0.6215 * t - 11.37 * pow(wind, 0.16) + 0.3965 * t * pow(wind, 0.16))
           FILTER (t <= 10 AND wind > 4.8) AS min_wind_chill
FROM (
    SELECT *, temperature AS t,
           ln(nullif(humidity, 0) / 100) + 17.625 * t / (243.04 + t) AS exponent,
           t + 0.33 * humidity * 0.06105 * exp(17.27 * t / (237.7 + t)) - 0.7 * wind / 3.6 - 4
               AS apparent
    FROM screened_readings
)
GROUP BY ALL
