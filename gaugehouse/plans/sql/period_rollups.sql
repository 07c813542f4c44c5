-- uses: current_days
SELECT location_id, period_level, date_trunc(period_level, one_day)::DATE AS period_start,
       count(*) AS n_days, count(temperature) AS n_temperatures,
       avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       coalesce(sum(precipitation), 0) AS total_precipitation
FROM (SELECT * RENAME (period_start AS one_day), unnest(['week', 'month', 'year']) AS period_level
      FROM current_days)
GROUP BY ALL
