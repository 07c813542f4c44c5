-- uses: header_fields
WITH headers AS (
    SELECT source_file, string_agg(name, ',' ORDER BY place) AS column_names, list(role) AS roles
    FROM header_fields WHERE section = 'observation' GROUP BY ALL
), sizes AS (
    SELECT source_file, arg_min(text, line) AS spelling, count(*) - 1 AS n_rows
    FROM numbered_lines WHERE section = 'observation' GROUP BY ALL
)
SELECT column_names,
       coalesce(array_to_string(list_filter(['id', 'time', 'temperature', 'precipitation'],
                                            lambda r: NOT list_contains(roles, r)), ','), '')
           AS lacking_roles,
       count(*) AS n_files, count(DISTINCT spelling) AS n_spellings,
       sum(n_rows)::BIGINT AS n_rows, min(source_file) AS first_file
FROM headers JOIN sizes USING (source_file) GROUP BY ALL
