SELECT source_file, line_no, location_id, time_text, temperature_2m, precipitation
FROM observation_rows
WHERE ('0x' || md5('42:' || source_file || ':' || line_no)[1:8])::BIGINT < 0.1 * pow(2, 32)
