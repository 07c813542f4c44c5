-- uses: seasonal_days, placed_locations, location_pairs
WITH RECURSIVE anomalies AS MATERIALIZED (
    SELECT location_id, period_start, kind, score,
           row_number() OVER (ORDER BY period_start, location_id) AS node
    FROM seasonal_days JOIN placed_locations USING (location_id) WHERE kind IS NOT NULL
), near AS (
    SELECT location_id, neighbour_id FROM location_pairs WHERE distance_km <= 50
    UNION ALL SELECT location_id, location_id FROM placed_locations
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM anomalies a JOIN near USING (location_id)
    JOIN anomalies b ON b.location_id = neighbour_id AND a.kind = b.kind
     AND abs(a.period_start - b.period_start) <= 1
), reached (node, origin) AS (
    SELECT node, node FROM anomalies
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
)
SELECT min(period_start) AS first_day, arg_min(location_id, node) AS first_location_id, kind,
       max(period_start) AS last_day, count(*) AS n_station_days,
       count(DISTINCT location_id) AS n_locations, arg_max(score, abs(score)) AS peak_zscore
FROM anomalies JOIN (SELECT node, min(origin) AS event_no FROM reached GROUP BY node) USING (node)
GROUP BY event_no, kind
