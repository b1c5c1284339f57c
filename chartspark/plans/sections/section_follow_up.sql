-- uses: held_entries
SELECT visit_mrn AS mrn, visit_id, 'FollowUp' AS section_type, source_id, section_date,
       section_time, author_name,
       concat('Kontrol berikutnya: ', visit_type_name, ' dengan ', paramedic_name,
              if(trim(appointment_notes, ' ') <> '', ' - ' || appointment_notes, '')
       ) AS section_text
FROM held_entries
WHERE kind = 'appointment' AND gc_appointment_status NOT IN ('0278^001', '0278^004')
