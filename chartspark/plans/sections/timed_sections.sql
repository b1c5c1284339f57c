-- uses: section_chief_complaint, section_review_of_systems, section_vital_signs
-- uses: section_diagnosis, section_laboratory, section_imaging, section_medication, section_notes
-- uses: section_procedure, section_discharge, section_allergy, section_surgery
-- uses: section_radiotherapy, section_hemodialysis, section_nutrition, clock_spellings
WITH stacked AS (
    FROM section_chief_complaint
    UNION ALL BY NAME FROM section_review_of_systems
    UNION ALL BY NAME FROM section_vital_signs
    UNION ALL BY NAME FROM section_diagnosis
    UNION ALL BY NAME FROM section_laboratory
    UNION ALL BY NAME FROM section_imaging
    UNION ALL BY NAME FROM section_medication
    UNION ALL BY NAME FROM section_notes
    UNION ALL BY NAME FROM section_procedure
    UNION ALL BY NAME FROM section_discharge
    UNION ALL BY NAME FROM section_allergy
    UNION ALL BY NAME FROM section_surgery
    UNION ALL BY NAME FROM section_radiotherapy
    UNION ALL BY NAME FROM section_hemodialysis
    UNION ALL BY NAME FROM section_nutrition
)
SELECT stacked.*
       REPLACE ('1900-01-01T' || clock AS section_time, is_abnormal IS TRUE AS is_abnormal)
FROM stacked LEFT JOIN clock_spellings ON typed = CASE
    WHEN section_type = 'Procedure' THEN replace(trim(section_time, ' '), '.', ':')
    WHEN trim(section_time, ' ') = '' THEN '00:00'
    ELSE trim(section_time, ' ') END
