-- uses: extract_visit_documents
WITH paged AS (
    SELECT visit_id, (row_number() OVER (ORDER BY visit_id) + 99) // 100 AS page_no
    FROM visits WHERE visit_id > 0
)
SELECT page_no, lag(max(paged.visit_id), 1, 0) OVER (ORDER BY page_no) AS last_visit_id,
       max(paged.visit_id) AS next_cursor, count(*) AS visit_count,
       count(d.visit_id) AS document_count, coalesce(sum(len(sections)), 0)::BIGINT AS section_count
FROM paged LEFT JOIN extract_visit_documents d ON d.visit_id = paged.visit_id
GROUP BY page_no
