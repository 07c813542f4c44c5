-- uses: current_days
WITH entries (location_id, period_start, category, measured_value, sort_key) AS (
    SELECT location_id, period_start, 'warmest', temperature, -temperature FROM current_days
    UNION ALL SELECT location_id, period_start, 'coldest', temperature, temperature
    FROM current_days
    UNION ALL SELECT location_id, period_start, 'wettest', precipitation, -precipitation
              FROM current_days WHERE precipitation > 0
)
SELECT period_start, category,
       row_number() OVER (PARTITION BY period_start, category ORDER BY sort_key,
           location_id)::INTEGER
           AS rank_no,
       location_id, measured_value, latitude, longitude
FROM entries LEFT JOIN locations USING (location_id)
WHERE measured_value IS NOT NULL QUALIFY rank_no <= 10
