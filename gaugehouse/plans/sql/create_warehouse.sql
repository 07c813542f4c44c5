WITH declared (table_name, names, types) AS (VALUES
    ('locations',
     ['location_id', 'latitude', 'longitude', 'elevation', 'timezone', 'timezone_abbreviation',
      'raw_location_hash'],
     ['bigint', 'double', 'double', 'double', 'string', 'string', 'string']),
    ('raw_climate',
     ['id', 'location_id', 'observed_at', 'payload', 'source_file', 'created_at'],
     ['bigint', 'bigint', 'timestamp_ntz', 'string', 'string', 'timestamp_ntz']),
    ('climate_metrics',
     ['metric_id', 'location_id', 'period_start', 'period_level', 'avg_temperature',
      'total_precipitation', 'aggregation_window', 'created_at'],
     ['bigint', 'bigint', 'date', 'string', 'double', 'double', 'string', 'timestamp_ntz'])
), counted (table_name, n_rows, n_filled) AS (
    SELECT 'locations', count(*),
           [count(location_id), count(latitude), count(longitude), count(elevation),
               count(timezone),
            count(timezone_abbreviation), count(raw_location_hash)]
    FROM locations
    UNION ALL
    SELECT 'raw_climate', count(*),
           [count(id), count(location_id), count(observed_at), count(payload), count(source_file),
            count(created_at)]
    FROM raw_climate
    UNION ALL
    SELECT 'climate_metrics', count(*),
           [count(metric_id), count(location_id), count(period_start), count(period_level),
            count(avg_temperature), count(total_precipitation), count(aggregation_window),
            count(created_at)]
    FROM climate_metrics
)
SELECT table_name, names[place] AS column_name, place::INTEGER AS column_position,
       types[place] AS type_name,
       names[place] NOT IN ('elevation', 'timezone', 'timezone_abbreviation', 'raw_location_hash',
                            'avg_temperature', 'total_precipitation', 'aggregation_window')
           AS is_required,
       n_rows, n_rows - n_filled[place] AS n_nulls
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM declared)
JOIN counted USING (table_name)
