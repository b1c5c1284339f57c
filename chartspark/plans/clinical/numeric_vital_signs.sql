-- uses: held_entries, clock_spellings
SELECT visit_id, visit_mrn, entry_id, entry_date, clock, vital_sign_label AS label,
       try_cast(replace(vital_sign_value, ',', '.') AS DECIMAL(18, 2)) AS value
FROM held_entries e
JOIN detail_lines l ON l.kind = e.kind AND parent_id = entry_id
LEFT JOIN clock_spellings ON typed = replace(trim(entry_time, ' '), '.', ':')
WHERE e.kind = 'vitals' AND NOT e.is_deleted AND NOT l.is_deleted
  AND regexp_full_match(trim(vital_sign_value, ' '), '\d{1,6}([.,]\d\d?)?')
