-- uses: screened_readings
WITH cells AS (
    SELECT station, [floor((6371 * part + 6371) / 40) FOR part IN [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))]] AS cell
    FROM (SELECT * FROM archived_locations
          QUALIFY 1 = row_number() OVER (PARTITION BY station ORDER BY source_file, line_no))
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), hours AS (
    SELECT centre AS cell, hour, avg(amount) AS amount
    FROM (SELECT station, date_trunc('hour', observed_at) AS hour, sum(precipitation) AS amount
          FROM screened_readings GROUP BY ALL) JOIN cells USING (station)
    JOIN (SELECT DISTINCT cell AS centre FROM cells) ON list_distance(cell, centre) < 2
    GROUP BY ALL
), gaps AS (
    SELECT station, cell, observed_at AS gap_end,
           lag(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS gap_start
    FROM screened_readings JOIN cells USING (station)
    QUALIFY date_diff('second', gap_start, gap_end) > 21600
)
SELECT station AS raw_location_hash, gap_start, gap_end, count(amount) AS n_hours_covered,
       sum(amount) AS precipitation_around
FROM gaps g
LEFT JOIN hours h ON g.cell = h.cell AND hour > gap_start AND hour + INTERVAL 1 HOUR <= gap_end
GROUP BY ALL
