-- uses: current_days
WITH days AS (
    SELECT *, year(period_start)::INTEGER AS year_no,
           CASE WHEN count(precipitation) OVER five = 5 THEN sum(precipitation) OVER five END
               AS five_days
    FROM current_days
    WINDOW five AS (PARTITION BY location_id, year(period_start) ORDER BY period_start
                    RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW)
), dry_days AS (
    SELECT location_id, year_no,
           period_start - row_number()
               OVER (PARTITION BY location_id ORDER BY period_start)::INTEGER
               AS spell
    FROM days WHERE precipitation < 1
), spells AS (
    SELECT location_id, year_no, max(n) AS longest
    FROM (SELECT *, count(*) AS n FROM dry_days GROUP BY ALL) GROUP BY ALL
)
SELECT location_id, year_no, count(*) AS n_days,
       sum(greatest(18 - temperature, 0)) FILTER (temperature IS NOT NULL) AS heating_degree_days,
       sum(greatest(temperature - 18, 0)) FILTER (temperature IS NOT NULL) AS cooling_degree_days,
       count(*) FILTER (temperature < 0) AS n_freezing_days,
       count(*) FILTER (precipitation >= 1) AS n_wet_days,
       max(precipitation) AS max_1day_precipitation, max(five_days) AS max_5day_precipitation,
       coalesce(max(longest), 0) AS longest_dry_spell
FROM days LEFT JOIN spells USING (location_id, year_no) GROUP BY ALL
