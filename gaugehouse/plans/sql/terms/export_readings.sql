-- The exports' observation rows that have a station and a time.
-- uses: export_observations
SELECT * FROM export_observations WHERE station IS NOT NULL AND observed_at IS NOT NULL
