SELECT host_name, file_name, line_no,
       row_number() OVER (PARTITION BY host_name, file_name ORDER BY line_no DESC
       )::INTEGER AS from_end,
       line_text
FROM service_logs QUALIFY from_end <= 50
