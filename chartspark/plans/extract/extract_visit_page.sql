-- uses: extract_visit_documents
WITH page AS (SELECT visit_id FROM visits WHERE visit_id > 123 ORDER BY visit_id LIMIT 100)
SELECT *, (SELECT max(visit_id) FROM page) AS next_cursor
FROM extract_visit_documents SEMI JOIN page USING (visit_id)
