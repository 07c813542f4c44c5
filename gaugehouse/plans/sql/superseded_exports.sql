-- uses: readings
SELECT source_file, count(*) AS n_readings,
       count(DISTINCT (station, observed_at)) AS n_station_times,
       count(*) FILTER (is_final) AS n_final, n_final = 0 AS is_superseded
FROM readings GROUP BY source_file
