-- uses: export_locations
SELECT source_file, line - 1 AS row_position, local_id AS location_id, latitude, longitude,
       elevation, utc_offset_seconds, timezone, timezone_abbreviation,
       station AS raw_location_hash, is_first
FROM export_locations
