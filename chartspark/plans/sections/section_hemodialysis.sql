-- uses: held_entries
SELECT visit_mrn AS mrn, visit_id, 'Hemodialysis' AS section_type, source_id, section_date,
       section_time, author_name,
       printf('Hemodialisis: Metode %s selama %s jam | Tarikan Cairan (UF): %s',
              coalesce(hd_method, '-'), coalesce(hd_duration::VARCHAR, '-'),
              coalesce(total_uf::VARCHAR, '-')) AS section_text
FROM held_entries WHERE kind = 'dialysis' AND NOT is_deleted
