-- uses: held_entries
SELECT mrn, visit_id, 'Procedure' AS section_type, source_id, section_date, section_time,
       author_name, concat(procedure_name, ': ', procedure_text) AS section_text
FROM held_entries WHERE kind = 'procedure' AND NOT is_deleted
