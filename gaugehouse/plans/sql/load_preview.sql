-- uses: export_readings, stored_locations, raw_measures
WITH latest AS (
    SELECT location_id, observed_at, [temperature, precipitation] AS held FROM raw_measures
    QUALIFY 1 = row_number() OVER (PARTITION BY location_id, observed_at
                                   ORDER BY created_at DESC, id DESC)
)
SELECT source_file, count(*) - count(held) AS n_new,
       count(*) FILTER (held IS NOT DISTINCT FROM [temperature, precipitation]) AS n_stored_alike,
       count(held) - n_stored_alike AS n_stored_otherwise
FROM export_readings
LEFT JOIN stored_locations USING (station)
LEFT JOIN latest USING (location_id, observed_at)
GROUP BY source_file
