-- uses: registered_visits, history_documents
WITH picked AS (
    SELECT visit_id FROM registered_visits
    WHERE full_name ILIKE '%wiralok%' AND visit_date >= DATE '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY person_key
                               ORDER BY visit_date DESC, visit_time DESC, visit_id DESC) <= 3
)
SELECT row_number() OVER (ORDER BY mrn NULLS FIRST, visit_date DESC, visit_id DESC) AS doc_no, *
FROM history_documents SEMI JOIN picked USING (visit_id)
