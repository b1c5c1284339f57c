-- uses: held_entries
SELECT visit_mrn AS mrn, visit_id, 'Surgery' AS section_type, source_id, section_date, section_time,
       author_name,
       printf('Tindakan Operasi: %s -> %s. Bius: %s. Perdarahan: %scc. Laporan: %s',
              coalesce(pre_operative_diagnosis, '-'), coalesce(post_operative_diagnosis, '-'),
              coalesce(anesthesia_type, '-'), coalesce(hemorrhage::VARCHAR, '-'),
              coalesce(referral_summary, '-')) AS section_text
FROM held_entries WHERE kind = 'surgery' AND NOT is_deleted
