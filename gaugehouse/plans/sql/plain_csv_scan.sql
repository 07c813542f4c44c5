-- uses: export_cells
SELECT source_file, line - 1 AS row_position, place AS column_position, name AS column_name,
       cell AS field_text
FROM export_cells WHERE section = 'plain'
