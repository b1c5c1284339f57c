-- uses: parsed_log_lines
WITH stamped AS (
    SELECT *, lead(line_no) OVER (PARTITION BY host_name, file_name ORDER BY line_no) AS next_no
    FROM parsed_log_lines WHERE ts_utc IS NOT NULL
)
SELECT e.host_name, e.file_name, e.line_no, e.ts_utc, e.message, count(t.line_no) AS trace_lines,
       string_agg(t.line_text, chr(10) ORDER BY t.line_no) AS stack_trace
FROM stamped e
LEFT JOIN service_logs t
  ON t.host_name = e.host_name AND t.file_name = e.file_name
 AND t.line_no > e.line_no AND t.line_no < coalesce(e.next_no, 9223372036854775807)
WHERE e.log_level = 'ERROR' GROUP BY ALL
