-- uses: visit_header, timed_sections
WITH nested AS (
    SELECT visit_id,
           list(struct_pack(section_type, section_date, author_name, section_text)
                ORDER BY section_type, section_date NULLS FIRST, section_time NULLS FIRST,
                         source_id NULLS FIRST, section_text, author_name NULLS FIRST) AS sections
    FROM (SELECT * REPLACE (coalesce(brief_text, section_text) AS section_text) FROM timed_sections)
    GROUP BY visit_id
)
SELECT visit_id, registration_no, mrn, attending_physician_name AS paramedic_name,
       registration_date, is_bpjs, sections
FROM visit_header LEFT JOIN nested USING (visit_id) WHERE visit_id > 0
