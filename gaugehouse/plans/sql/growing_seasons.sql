-- uses: current_days, placed_locations
WITH days AS (
    SELECT location_id, period_start, temperature,
           if(latitude < 0, make_date(year(period_start) - (month(period_start) < 7)::INT, 7, 1),
              make_date(year(period_start), 1, 1)) AS year_start
    FROM current_days JOIN placed_locations USING (location_id) WHERE temperature IS NOT NULL
), spells AS (
    SELECT *, count(*) OVER six = 6 AND min(temperature) OVER six > 5 AS is_warm,
           count(*) OVER six = 6 AND max(temperature) OVER six < 5 AS is_cold
    FROM days
    WINDOW six AS (PARTITION BY location_id, year_start ORDER BY period_start
                   RANGE BETWEEN CURRENT ROW AND INTERVAL 5 DAY FOLLOWING)
), started AS (
    SELECT *, min(period_start) FILTER (is_warm) OVER (PARTITION BY location_id, year_start)
                  AS season_start
    FROM spells
), ended AS (
    SELECT *, min(period_start) FILTER (is_cold AND period_start > season_start
                                        AND period_start >= year_start + INTERVAL 6 MONTH)
                  OVER (PARTITION BY location_id, year_start) AS season_end
    FROM started
)
SELECT location_id, year_start, count(*) AS n_temperatures, season_start, season_end,
       sum(greatest(temperature - 5, 0)) FILTER (
           period_start >= season_start AND period_start < coalesce(season_end, 'infinity')
       ) AS growing_degree_days,
       sum(greatest(temperature - 5, 0)) AS yearly_degree_days
FROM ended GROUP BY location_id, year_start, season_start, season_end
