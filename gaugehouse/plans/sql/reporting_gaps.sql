-- uses: readings
SELECT station AS raw_location_hash,
       lag(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS gap_start,
       observed_at AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM readings WHERE is_final QUALIFY gap_seconds > 21600
