-- uses: section_chief_complaint, section_complaint_fallback, section_review_of_systems
-- uses: section_vital_signs, section_diagnosis, section_laboratory, section_imaging
-- uses: section_medication, section_notes, section_procedure, section_discharge, section_follow_up
SELECT mrn, visit_id, section_type, source_id, section_date, section_time, author_name,
       diagnosis_type, is_abnormal, section_text
FROM (
    FROM section_chief_complaint
    UNION ALL BY NAME FROM section_complaint_fallback
    UNION ALL BY NAME FROM section_review_of_systems
    UNION ALL BY NAME FROM section_vital_signs
    UNION ALL BY NAME
        SELECT * REPLACE (v1_author_name AS author_name, v1_text AS section_text)
        FROM section_diagnosis
    UNION ALL BY NAME FROM section_laboratory
    UNION ALL BY NAME FROM section_imaging
    UNION ALL BY NAME FROM section_medication
    UNION ALL BY NAME FROM section_notes
    UNION ALL BY NAME FROM section_procedure
    UNION ALL BY NAME FROM section_discharge
    UNION ALL BY NAME FROM section_follow_up
)
