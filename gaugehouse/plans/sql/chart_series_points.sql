-- uses: current_days
SELECT * FROM (
    SELECT location_id,
           (1 + (period_start - min(period_start) OVER whole) * 60
               // (max(period_start) OVER whole - min(period_start) OVER whole + 1))::INTEGER
               AS column_no,
           period_start, temperature AS avg_temperature
    FROM current_days WHERE temperature IS NOT NULL WINDOW whole AS (PARTITION BY location_id)
)
WINDOW part AS (PARTITION BY location_id, column_no)
QUALIFY 1 IN (row_number() OVER (part ORDER BY period_start),
              row_number() OVER (part ORDER BY period_start DESC),
              row_number() OVER (part ORDER BY avg_temperature, period_start),
              row_number() OVER (part ORDER BY avg_temperature DESC, period_start))
