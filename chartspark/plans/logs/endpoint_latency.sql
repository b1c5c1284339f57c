-- uses: parsed_log_lines
WITH timed AS (
    SELECT service, split_part(message, ' ', 2) AS endpoint, ts_utc::DATE AS day,
           list_sort(list(split_part(message, ' ', 4)::INTEGER)) AS times
    FROM parsed_log_lines
    WHERE log_level IS NOT NULL AND regexp_matches(message, '^answered \S+ in \d{1,9} ms')
    GROUP BY ALL
)
SELECT service, endpoint, day, len(times) AS calls, times[(calls * 50 + 99) // 100] AS p50_ms,
       times[(calls * 95 + 99) // 100] AS p95_ms, times[(calls * 99 + 99) // 100] AS p99_ms,
       times[calls] AS max_ms
FROM timed
