-- uses: registered_visits, history_documents
WITH picked AS (
    SELECT visit_id FROM registered_visits WHERE registered_mrn = 99999 AND year(visit_date) = 2025
)
SELECT row_number() OVER (ORDER BY mrn NULLS FIRST, visit_date DESC, visit_id DESC) AS doc_no, *
FROM history_documents SEMI JOIN picked USING (visit_id)
