-- uses: current_days
WITH entries (location_id, period_start, category, measured_value, sort_key) AS (
    SELECT location_id, period_start, 'warmest', temperature, -temperature FROM current_days
    UNION ALL SELECT location_id, period_start, 'coldest', temperature, temperature
    FROM current_days
    UNION ALL SELECT location_id, period_start, 'wettest', precipitation, -precipitation
              FROM current_days
), breaks AS (
    SELECT *, min(sort_key) OVER earlier AS beaten FROM entries
    WINDOW earlier AS (PARTITION BY location_id, category ORDER BY period_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY sort_key < beaten AND count(sort_key) OVER earlier >= 365
)
SELECT b.location_id, b.period_start, b.category, b.measured_value,
       min(e.measured_value) AS previous_record, min(e.period_start) AS previous_record_day
FROM breaks b
JOIN entries e ON b.location_id = e.location_id AND b.category = e.category
    AND b.beaten = e.sort_key
GROUP BY ALL
