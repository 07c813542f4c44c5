-- uses: raw_members
SELECT name AS member_name, json_type, count(DISTINCT id) AS n_rows,
       count(DISTINCT source_file) AS n_files, count(DISTINCT location_id) AS n_locations,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM raw_climate JOIN raw_members USING (id) GROUP BY ALL
