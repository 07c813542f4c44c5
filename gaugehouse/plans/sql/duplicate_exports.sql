-- uses: numbered_lines
WITH contents AS (
    SELECT file_path, landed_at, count(line) AS n_lines,
           string_agg(text, chr(10) ORDER BY line) AS whole_text
    FROM export_files LEFT JOIN numbered_lines ON file_path = source_file
    WHERE ends_with(file_path, '.csv') AND NOT contains(file_path, '/')
    GROUP BY file_path, landed_at
)
SELECT file_path AS source_file, n_lines, count(*) OVER (PARTITION BY whole_text) AS n_copies,
       first_value(file_path) OVER (PARTITION BY whole_text ORDER BY landed_at, file_path)
           AS original_file,
       file_path <> original_file AS is_redundant
FROM contents
