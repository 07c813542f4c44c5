-- uses: export_readings
WITH traced AS (
    SELECT source_file,
           nullif(first(source_file) OVER (
               PARTITION BY station, observed_at, temperature + 0, precipitation + 0
               ORDER BY landed_at, source_file), source_file) AS origin
    FROM export_readings JOIN export_files ON source_file = file_path
)
SELECT source_file, sum(n)::BIGINT AS n_readings,
       coalesce(sum(n) FILTER (origin IS NOT NULL), 0)::BIGINT AS n_redelivered,
       first(origin ORDER BY n DESC, origin) FILTER (origin IS NOT NULL) AS main_source
FROM (SELECT *, count(*) AS n FROM traced GROUP BY ALL)
GROUP BY source_file
