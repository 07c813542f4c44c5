-- uses: current_days
WITH dry AS (
    SELECT location_id, period_start, avg(precipitation) OVER recent
               / nullif(avg(precipitation) OVER (PARTITION BY location_id), 0) AS ratio
    FROM current_days WHERE precipitation >= 0
    WINDOW recent AS (PARTITION BY location_id ORDER BY period_start
                      RANGE INTERVAL 29 DAY PRECEDING)
    QUALIFY count(*) OVER recent >= 25 AND round(ratio, 9) < 0.25
), starts AS (
    SELECT location_id, period_start AS first_day FROM dry
    EXCEPT SELECT location_id, period_start + 1 FROM dry
)
SELECT d.location_id, first_day, max(period_start) AS last_day, count(*) AS n_days,
       min(ratio) AS lowest_share
FROM dry d ASOF JOIN starts s ON d.location_id = s.location_id AND period_start >= first_day
GROUP BY ALL HAVING n_days >= 7
