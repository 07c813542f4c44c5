-- uses: current_days
SELECT d.location_id, d.period_start, span || 'd' AS aggregation_window, count(*) AS n_days,
       count(w.temperature) AS n_temperatures, avg(w.temperature) AS avg_temperature,
       coalesce(sum(w.precipitation), 0) AS total_precipitation
FROM (SELECT *, unnest([7, 30]) AS span FROM current_days) d
JOIN current_days w ON d.location_id = w.location_id
 AND w.period_start > d.period_start - span AND w.period_start <= d.period_start
GROUP BY ALL
