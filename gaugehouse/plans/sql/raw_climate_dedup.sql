SELECT *, count(*) OVER copies AS n_copies, count(DISTINCT payload) OVER copies AS n_payloads
FROM raw_climate
WINDOW copies AS (PARTITION BY location_id, observed_at)
QUALIFY 1 = row_number() OVER (copies ORDER BY created_at DESC, id DESC)
