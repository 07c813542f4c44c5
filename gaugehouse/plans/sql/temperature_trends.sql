-- uses: current_days
SELECT location_id, count(*) AS n_pairs, count(*) FILTER (slope > 0) AS n_rising,
       count(*) FILTER (slope < 0) AS n_falling, median(slope) AS slope_per_year,
       (n_rising - n_falling) / n_pairs AS trend_strength
FROM (
    SELECT a.location_id,
           (b.temperature - a.temperature) / (year(b.period_start) - year(a.period_start)) AS slope
    FROM current_days a JOIN current_days b
      ON a.location_id = b.location_id AND month(a.period_start) = month(b.period_start)
     AND year(a.period_start) < year(b.period_start)
)
WHERE slope IS NOT NULL GROUP BY location_id
