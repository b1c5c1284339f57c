-- uses: visit_header, visit_sections_v1
WITH picked AS (
    SELECT * EXCLUDE (triage_level, is_pregnant_patient, age_in_year, is_bpjs, registration_date)
    FROM visit_header
    WHERE (mrn = 99999 OR patient_name ILIKE '%wiralok%')
      AND visit_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY mrn
                               ORDER BY visit_date DESC, visit_time DESC, visit_id DESC) <= 5
), nested AS (
    SELECT visit_id,
           list(struct_pack(section_type, source_id, section_date, section_time, author_name,
                            diagnosis_type, is_abnormal, section_text)
                ORDER BY section_type, section_date NULLS FIRST, section_time NULLS FIRST,
                         source_id NULLS FIRST, section_text, author_name NULLS FIRST,
                         diagnosis_type NULLS FIRST, is_abnormal NULLS FIRST) AS sections
    FROM visit_sections_v1 GROUP BY visit_id
)
SELECT row_number() OVER (ORDER BY mrn NULLS FIRST, visit_date DESC, visit_id DESC) AS doc_no, *
FROM picked LEFT JOIN nested USING (visit_id)
