-- uses: header_fields, export_cells
WITH counts AS (
    SELECT name, cell, count(*) AS n FROM export_cells
    WHERE section = 'observation' AND is_leftmost AND cell IS NOT NULL
    GROUP BY name, cell
)
SELECT name AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(cell) AS n_unique,
       first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM (SELECT DISTINCT name FROM header_fields WHERE section = 'observation')
LEFT JOIN counts USING (name)
GROUP BY name
