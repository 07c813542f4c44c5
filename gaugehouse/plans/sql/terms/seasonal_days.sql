-- Current days against their location's calendar month.
-- uses: current_days
SELECT *, temperature - baseline_mean AS departure,
       coalesce(departure / baseline_std, 0) AS score,
       CASE WHEN score >= 2.5 THEN 'warm' WHEN score <= -2.5 THEN 'cold' END AS kind
FROM (
    SELECT *, count(temperature) OVER season AS n_baseline,
           avg(temperature) OVER season AS baseline_mean,
           CASE WHEN stddev_samp(temperature) OVER season >= 1e-9
                THEN stddev_samp(temperature) OVER season END AS baseline_std
    FROM current_days
    WINDOW season AS (PARTITION BY location_id, month(period_start))
)
