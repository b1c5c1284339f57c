-- uses: clock_spellings
SELECT DISTINCT kind, entry_id, entry_time, DATE '1900-01-01' + clock::TIME AS clean_time,
       entry_date + clock::TIME AS entry_at,
       CASE WHEN coalesce(trim(entry_time, ' '), '') = '' THEN 'missing'
            WHEN clock IS NULL THEN 'invalid'
            WHEN contains(entry_time, '.') THEN 'repaired' ELSE 'valid' END AS time_status
FROM chart_entries LEFT JOIN clock_spellings ON typed = replace(trim(entry_time, ' '), '.', ':')
