-- uses: visit_header, timed_sections
WITH quirky AS (
    SELECT * REPLACE (coalesce(brief_text, section_text) AS section_text)
    FROM timed_sections WHERE section_type <> 'Procedure' OR visit_id = 552
    UNION ALL
    SELECT s.* REPLACE (concat('Kondisi Keluar: ', discharge_condition) AS section_text)
    FROM timed_sections s JOIN visits USING (visit_id) WHERE section_type = 'Discharge'
), nested AS (
    SELECT visit_id,
           list(struct_pack(section_type, section_date, author_name, section_text)
                ORDER BY section_type, section_date NULLS FIRST, section_time NULLS FIRST,
                         source_id NULLS FIRST, section_text, author_name NULLS FIRST) AS sections
    FROM quirky GROUP BY visit_id
)
SELECT visit_id, registration_no, mrn, attending_physician_name AS paramedic_name,
       registration_date, is_bpjs, sections
FROM visit_header LEFT JOIN nested USING (visit_id) WHERE visit_id > 0
