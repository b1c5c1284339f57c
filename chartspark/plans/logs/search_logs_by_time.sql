-- uses: parsed_log_lines
SELECT host_name, file_name, line_no, ts_utc + INTERVAL 7 HOUR AS ts_local, line_text
FROM parsed_log_lines
WHERE ts_local BETWEEN TIMESTAMP '2026-09-07 09:00:00' AND TIMESTAMP '2026-09-07 10:00:00'
