-- uses: raw_measures, raw_members
SELECT id, location_id, observed_at, temperature, precipitation,
       max(number) FILTER (name = 'relative_humidity_2m_pct') AS relative_humidity,
       max(number) FILTER (name = 'wind_speed_10m_km_h') AS wind_speed,
       max(number) FILTER (name = 'pm2.5') AS pm2_5,
       max(number) FILTER (name = 'utc_offset_seconds') AS utc_offset_seconds,
       max(text) FILTER (name = 'remark' AND json_type = 'string') AS remark,
       count(name)::INTEGER AS n_members
FROM raw_measures LEFT JOIN raw_members USING (id) GROUP BY ALL
