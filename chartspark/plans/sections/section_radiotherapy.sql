-- uses: held_entries
SELECT visit_mrn AS mrn, visit_id, 'Radiotherapy' AS section_type, source_id, section_date,
       section_time, NULL::VARCHAR AS author_name,
       printf('Radioterapi: Stadium %s | Total Dosis: %s',
              coalesce(cancer_staging, '-'), coalesce(total_dosage::VARCHAR, '-')) AS section_text
FROM held_entries WHERE kind = 'radiotherapy' AND NOT is_deleted
