-- The archived observations with a station and a time; is_final marks the last delivered.
-- uses: archived_observations
SELECT *, observed_at::DATE AS period_start,
       1 = row_number() OVER (PARTITION BY station, observed_at
                              ORDER BY received_at DESC, source_file DESC, line_no DESC) AS is_final
FROM archived_observations
WHERE station IS NOT NULL AND observed_at IS NOT NULL
