-- uses: parsed_log_lines
WITH events AS (
    FROM parsed_log_lines WHERE log_level IS NOT NULL
), starts AS (
    SELECT DISTINCT host_name, service, ts_utc AS start
    FROM events WHERE log_level = 'INFO' AND starts_with(message, 'ready on ')
), placed AS (
    FROM events e, LATERAL (
        SELECT count(*) FILTER (start <= ts_utc) AS run_no,
               max(start) FILTER (start <= ts_utc) AS started_at,
               min(start) FILTER (start > ts_utc) AS next_start_at
        FROM starts s WHERE s.host_name = e.host_name AND s.service = e.service
    )
)
SELECT host_name, service, run_no, started_at, next_start_at, max(ts_utc) AS last_event_at,
       count(*) AS event_count, count(*) FILTER (log_level = 'ERROR') AS error_count,
       last(message ORDER BY ts_utc, file_name, line_no) FILTER (log_level = 'ERROR') AS last_error
FROM placed GROUP BY ALL
