-- uses: timed_sections
SELECT mrn, visit_id, section_type, source_id, section_date, section_time, author_name,
       diagnosis_type, is_abnormal, section_text
FROM timed_sections
