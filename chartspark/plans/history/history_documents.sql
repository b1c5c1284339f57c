-- uses: visit_header, visit_sections
WITH nested AS (
    SELECT visit_id,
           list(struct_pack(section_type, source_id, section_date, section_time, author_name,
                            diagnosis_type, is_abnormal, section_text)
                ORDER BY section_type, section_date NULLS FIRST, section_time NULLS FIRST,
                         source_id NULLS FIRST, section_text, author_name NULLS FIRST,
                         diagnosis_type NULLS FIRST, is_abnormal NULLS FIRST) AS sections
    FROM visit_sections GROUP BY visit_id
)
SELECT visit_header.*
           EXCLUDE (triage_level, is_pregnant_patient, age_in_year, is_bpjs, registration_date),
       registration_date, is_bpjs, sections
FROM visit_header LEFT JOIN nested USING (visit_id)
