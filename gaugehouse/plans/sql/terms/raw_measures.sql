-- The raw rows with their payloads' temperature and precipitation.
-- uses: raw_members
SELECT * FROM raw_climate LEFT JOIN (
    SELECT id,
           arg_min_null(number, list_position(
               ['temperature_2m', 'temperature_2m_degc', 'temperature'], name)) AS temperature,
           arg_min_null(number, list_position(
               ['precipitation', 'precipitation_mm'], name)) AS precipitation
    FROM raw_members GROUP BY id
) USING (id)
