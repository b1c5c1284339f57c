-- uses: extract_visit_documents
SELECT * EXCLUDE (sections), sections[part_no * 20 - 19:part_no * 20] AS sections
FROM (
    SELECT *, unnest(generate_series(1, (coalesce(len(sections), 1) + 19) // 20)) AS part_no
    FROM extract_visit_documents
)
