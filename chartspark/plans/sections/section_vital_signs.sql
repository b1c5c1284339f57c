-- uses: held_entries
WITH measurements AS (
    SELECT parent_id AS entry_id,
           if(gc_value_type = 'X103^001', concat(' ', value_unit), '') AS unit,
           concat(vital_sign_label, ': ',
                  if(trim(vital_sign_value, ' ') <> '', vital_sign_value || unit, '-')) AS line
    FROM detail_lines WHERE kind = 'vitals' AND NOT is_deleted
), listed AS (
    SELECT entry_id, string_agg(line, '; ' ORDER BY line) AS section_text
    FROM measurements GROUP BY ALL
)
SELECT visit_mrn AS mrn, visit_id, 'VitalSign' AS section_type, source_id, section_date,
       section_time, author_name, section_text
FROM held_entries JOIN listed USING (entry_id) WHERE kind = 'vitals' AND NOT is_deleted
