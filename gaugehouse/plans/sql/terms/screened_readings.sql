-- The final readings, with null in place of impossible values.
-- uses: readings
SELECT station, observed_at, period_start, latitude,
       CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature END AS temperature,
       CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity,
       CASE WHEN wind BETWEEN 0 AND 410 THEN wind END AS wind,
       CASE WHEN precipitation BETWEEN 0 AND 2000 THEN precipitation END AS precipitation
FROM readings WHERE is_final
