-- uses: archived_locations, archived_observations, stored_locations
WITH all_locations AS (
    SELECT false AS pending, location_id, latitude, longitude, raw_location_hash FROM locations
    UNION ALL SELECT true, NULL, latitude, longitude, station FROM archived_locations
), all_raw AS (
    SELECT false AS pending, id, location_id, observed_at FROM raw_climate
    UNION ALL SELECT true, NULL, location_id, observed_at
              FROM archived_observations LEFT JOIN stored_locations USING (station)
), all_metrics AS (
    SELECT false AS pending, metric_id, location_id, period_start, period_level, aggregation_window
    FROM climate_metrics
    UNION ALL
    SELECT true, NULL, l.location_id, period_start, period_level, NULL
    FROM climate_metrics_staging LEFT JOIN stored_locations l
      ON station = sha1(printf('%.6f:%.6f', latitude + 0.0, longitude + 0.0))
     AND isfinite(latitude) AND isfinite(longitude)
), checked (table_name, rule_name, pending, broken) AS (
    SELECT 'locations', 'id_unique', pending, count(location_id) OVER (PARTITION BY location_id) > 1
    FROM all_locations
    UNION ALL
    SELECT 'locations', 'coordinates_filled', pending, latitude IS NULL OR longitude IS NULL
    FROM all_locations
    UNION ALL
    SELECT 'locations', 'coordinates_unique', pending,
           latitude IS NOT NULL AND count(longitude) OVER (PARTITION BY latitude, longitude) > 1
    FROM all_locations
    UNION ALL
    SELECT 'locations', 'hash_unique', pending,
           count(raw_location_hash) OVER (PARTITION BY raw_location_hash) > 1
    FROM all_locations
    UNION ALL
    SELECT 'raw_climate', 'id_unique', pending, count(id) OVER (PARTITION BY id) > 1 FROM all_raw
    UNION ALL
    SELECT 'raw_climate', 'time_filled', pending, observed_at IS NULL FROM all_raw
    UNION ALL
    SELECT 'raw_climate', 'location_known', pending, latitude IS NULL
    FROM all_raw LEFT JOIN locations USING (location_id)
    UNION ALL
    SELECT 'climate_metrics', 'id_unique', pending,
           count(metric_id) OVER (PARTITION BY metric_id) > 1
    FROM all_metrics
    UNION ALL
    SELECT 'climate_metrics', 'location_known', pending, latitude IS NULL
    FROM all_metrics LEFT JOIN locations USING (location_id)
    UNION ALL
    SELECT 'climate_metrics', 'key_unique', pending, count(location_id)
           OVER (PARTITION BY location_id, period_start, period_level, aggregation_window) > 1
    FROM all_metrics
), rules (table_name, rule_name) AS (
    SELECT 'locations',
           unnest(['id_unique', 'coordinates_filled', 'coordinates_unique', 'hash_unique'])
    UNION ALL SELECT 'raw_climate', unnest(['id_unique', 'time_filled', 'location_known'])
    UNION ALL SELECT 'climate_metrics', unnest(['id_unique', 'location_known', 'key_unique'])
)
SELECT table_name, rule_name, count(pending) AS n_rows,
       count(*) FILTER (broken AND NOT pending) AS n_stored_violations,
       count(*) FILTER (broken AND pending) AS n_pending_violations
FROM rules LEFT JOIN checked USING (table_name, rule_name) GROUP BY ALL
