-- uses: held_entries
SELECT visit_mrn AS mrn, visit_id,
       if(gc_paramedic_master_type = 'X019^001', 'PhysicianNote', 'NursingNote') AS section_type,
       source_id, section_date, section_time, author_name, note_text AS section_text
FROM held_entries
WHERE kind = 'note' AND NOT is_deleted AND gc_note_type IS NULL
  AND trim(note_text, ' ') NOT IN ('', '-')
