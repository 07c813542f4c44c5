-- Every line of every export, with its section and the number of that section's header line.
WITH numbered AS (
    SELECT file_path AS source_file, regexp_replace(line_text, '\r$', '') AS text,
           row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS line
    FROM export_lines JOIN export_files USING (file_path)
    WHERE ends_with(file_path, '.csv') AND NOT contains(file_path, '/')
), separated AS (
    SELECT *, min(line) FILTER (text = '') OVER (PARTITION BY source_file) AS separator
    FROM numbered
), sectioned AS (
    SELECT *, CASE WHEN separator IS NULL THEN 'plain'
                   WHEN separator < 3 OR text = '' THEN NULL
                   WHEN line < separator THEN 'location' ELSE 'observation' END AS section
    FROM separated
)
SELECT *, min(line) OVER (PARTITION BY source_file, section) AS header_line,
       list_transform(
           regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda x: if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)) AS fields
FROM sectioned
