SELECT location_id, period_start, len(times) AS n_versions,
       times[1] AS first_written_at, times[-1] AS current_written_at,
       temperatures[1] AS first_temperature, temperatures[-1] AS current_temperature,
       amounts[1] AS first_precipitation, amounts[-1] AS current_precipitation,
       first_temperature IS DISTINCT FROM current_temperature
           OR first_precipitation IS DISTINCT FROM current_precipitation AS is_changed
FROM (
    SELECT location_id, period_start, list(created_at ORDER BY metric_id) AS times,
           list(if(isfinite(avg_temperature), avg_temperature, NULL) ORDER BY metric_id)
               AS temperatures,
           list(if(isfinite(total_precipitation), total_precipitation, NULL) ORDER BY metric_id)
               AS amounts
    FROM climate_metrics WHERE period_level = 'day' AND aggregation_window IS NULL
    GROUP BY ALL HAVING count(*) > 1
)
