WITH stamped AS (
    SELECT *, try_strptime(left(line_text, 26), '[%Y-%m-%dT%H:%M:%S.%gZ]') AS loose,
           if(strftime(loose, '[%Y-%m-%dT%H:%M:%S.%gZ]') = left(line_text, 26) AND year(loose) > 0,
              loose, NULL) AS ts_utc
    FROM service_logs
)
SELECT host_name, file_name, line_no, split_part(file_name, '.', 1) AS service,
       CASE WHEN starts_with(file_name, service || '.out') THEN 'stdout'
            WHEN starts_with(file_name, service || '.err') THEN 'stderr' END AS log_stream,
       ts_utc,
       if(ts_utc IS NULL, NULL, [
           level FOR level IN ['INFO', 'WARN', 'ERROR']
           IF starts_with(substr(line_text, 27), ' [' || level || '] ')][1]) AS log_level,
       coalesce(substr(line_text, 31 + length(log_level)), line_text) AS message, line_text
FROM stamped
