-- uses: current_days, location_pairs
WITH differences AS (
    SELECT p.location_id, neighbour_id, a.period_start, a.temperature - b.temperature AS difference
    FROM location_pairs p
    JOIN current_days a ON p.location_id = a.location_id
    JOIN current_days b ON p.neighbour_id = b.location_id AND a.period_start = b.period_start
    WHERE p.location_id < neighbour_id AND distance_km <= 25 AND difference IS NOT NULL
), splits AS (
    SELECT location_id, neighbour_id, period_start AS shift_day,
           count(*) OVER earlier AS n_earlier, count(*) OVER later AS n_later,
           avg(difference) OVER later - avg(difference) OVER earlier AS shift_degrees,
           pow(shift_degrees, 2) * n_earlier * n_later / (n_earlier + n_later) AS gain
    FROM differences
    WINDOW earlier AS (PARTITION BY location_id, neighbour_id ORDER BY period_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY location_id, neighbour_id ORDER BY period_start
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY n_earlier >= 30 AND n_later >= 30 AND n_earlier + n_later >= 120
), best AS (
    SELECT * FROM splits
    QUALIFY gain >= max(gain) OVER (PARTITION BY location_id, neighbour_id) - 1e-6
)
SELECT location_id, neighbour_id, n_earlier + n_later AS n_days, shift_day, shift_degrees,
       round(abs(shift_degrees), 6) >= 1 AS is_shift
FROM best QUALIFY shift_day = min(shift_day) OVER (PARTITION BY location_id, neighbour_id)
