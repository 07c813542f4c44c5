-- uses: readings
SELECT station AS raw_location_hash,
       row_number() OVER (PARTITION BY station ORDER BY md5('42:' || source_file || ':' || line_no),
                          source_file, line_no)::INTEGER AS draw_no,
       source_file, line_no, observed_at, temperature, precipitation,
       greatest(count(*) OVER (PARTITION BY station) / 100, 1) AS sample_weight
FROM readings QUALIFY draw_no <= 100
