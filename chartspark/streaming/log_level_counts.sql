-- uses: parsed_log_lines
SELECT service, time_bucket(INTERVAL 10 MINUTE, ts_utc) AS window_start,
       count(*) FILTER (log_level = 'INFO') AS info_count,
       count(*) FILTER (log_level = 'WARN') AS warn_count,
       count(*) FILTER (log_level = 'ERROR') AS error_count,
       error_count / count(*) AS error_share
FROM parsed_log_lines WHERE log_level IS NOT NULL GROUP BY service, window_start
