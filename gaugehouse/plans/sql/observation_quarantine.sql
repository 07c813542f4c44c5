-- uses: archived_observations
WITH checked AS (
    SELECT o.*, ['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'] AS missing,
           CASE WHEN list_contains(missing, coalesce(time_text, '')) THEN 'missing_time'
                WHEN t.observed_at IS NULL THEN 'bad_time'
                WHEN t.station IS NULL THEN 'no_station'
                WHEN t.temperature IS NULL AND NOT list_contains(missing, o.temperature_2m)
                    THEN 'bad_temperature'
                WHEN t.precipitation IS NULL AND NOT list_contains(missing, o.precipitation)
                    THEN 'bad_precipitation' END AS reason
    FROM observation_rows o JOIN archived_observations t USING (source_file, line_no)
)
SELECT source_file, line_no, reason,
       reason IN ('missing_time', 'bad_time', 'no_station') AS is_rejected,
       CASE reason WHEN 'no_station' THEN location_id WHEN 'bad_temperature' THEN temperature_2m
                   WHEN 'bad_precipitation' THEN precipitation ELSE time_text END AS field_text
FROM checked WHERE reason IS NOT NULL
