-- Every row's field under each of its header's columns: its text, if not missing, and its number.
-- uses: numbered_lines, header_fields
SELECT *, CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
       CASE WHEN number = floor(number) AND abs(number) < pow(2, 53) THEN number::BIGINT END
           AS whole
FROM (
    SELECT source_file, section, line, place, name, role, is_leftmost,
           CASE WHEN section = 'location'
                  OR fields[place] NOT IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
                THEN nullif(fields[place], '') END AS cell
    FROM numbered_lines JOIN header_fields USING (source_file, section)
    WHERE line > header_line
)
