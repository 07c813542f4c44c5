-- uses: header_fields
SELECT source_file, section, place AS column_position, header_text, name AS column_name,
       role AS role_name
FROM header_fields WHERE section <> 'plain'
