-- uses: held_entries, section_chief_complaint
SELECT visit_mrn AS mrn, visit_id, 'ChiefComplaint' AS section_type, source_id, section_date,
       section_time, concat(paramedic_name, ' (Entried By: ', created_by_name, ')') AS author_name,
       note_text AS section_text
FROM held_entries ANTI JOIN section_chief_complaint USING (visit_id)
WHERE kind = 'note' AND NOT is_deleted AND gc_patient_note_type = 'X011^007'
  AND trim(note_text, ' ') NOT IN ('', '-')
