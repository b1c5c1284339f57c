-- uses: held_entries
WITH findings AS (
    SELECT parent_id AS entry_id,
           ['Not Examined', 'Normal', 'Other', 'Abnormal'][
               list_position([is_not_examined, is_normal, is_other, true], true)] AS state,
           concat(ro_system, ': ', state,
                  if(trim(remarks, ' ') <> '', ' : ' || remarks, '')) AS line
    FROM detail_lines WHERE kind = 'review' AND NOT is_deleted
), listed AS (
    SELECT entry_id, string_agg(line, '; ' ORDER BY line) AS section_text FROM findings GROUP BY ALL
)
SELECT visit_mrn AS mrn, visit_id, 'ReviewOfSystem' AS section_type, source_id, section_date,
       section_time, author_name, section_text
FROM held_entries JOIN listed USING (entry_id) WHERE kind = 'review' AND NOT is_deleted
