-- uses: held_entries
SELECT mrn, visit_id, 'Diagnosis' AS section_type, source_id, section_date, section_time,
       author_name,
       concat(printf('Diagnosis (%s): ', coalesce(diagnose_type, '-')), diagnosis_text,
              ' [' || diagnose_name || ']') AS section_text,
       diagnose_type AS diagnosis_type,
       section_text || if(trim(final_diagnosis_text, ' ') <> '',
                          ' | Diagnosis Akhir: ' || final_diagnosis_text, '') AS v1_text,
       if(gc_diagnose_type = 'X029^000', NULL, author_name) AS v1_author_name
FROM held_entries WHERE kind = 'diagnosis' AND NOT is_deleted
