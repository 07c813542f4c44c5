-- uses: current_days
WITH scored AS (
    SELECT location_id,
           CASE WHEN stddev_samp(temperature) OVER history >= 1e-9 THEN round(
               (temperature - avg(temperature) OVER history)
                   / stddev_samp(temperature) OVER history, 9)
           END AS score
    FROM current_days WINDOW history AS (PARTITION BY location_id)
)
SELECT z_threshold, count(*) FILTER (score >= z_threshold) AS n_warm,
       count(*) FILTER (score <= -z_threshold) AS n_cold,
       count(DISTINCT location_id) FILTER (abs(score) >= z_threshold) AS n_locations,
       (n_warm + n_cold) / nullif(count(location_id), 0) AS flagged_share
FROM (SELECT unnest([1.5, 2, 2.5, 3, 3.5, 4])::DOUBLE AS z_threshold) LEFT JOIN scored ON true
GROUP BY z_threshold
