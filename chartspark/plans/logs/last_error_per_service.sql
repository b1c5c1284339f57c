-- uses: tail_log_files
SELECT host_name, split_part(file_name, '.', 1) AS service, line_no, line_text
FROM tail_log_files
WHERE from_end = 1 AND service <> '' AND file_name = service || '.err.log' AND line_text <> ''
