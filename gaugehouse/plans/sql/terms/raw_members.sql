-- The top-level members of the raw payloads, with the number that each holds.
WITH objects AS (
    SELECT id, CASE WHEN json_valid(payload) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS document
    FROM raw_climate
), members AS (
    SELECT o.id, m.key AS name, m.value ->> '$' AS text,
           CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
                       WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM objects o, json_each(o.document) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY o.id, m.key)
)
SELECT *, CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM members
