-- uses: validate_api_requests, registered_visits, history_documents
WITH requests AS (
    SELECT * FROM api_requests JOIN validate_api_requests USING (request_id, endpoint)
    WHERE endpoint = 'history/get'
), about AS (
    SELECT * FROM requests JOIN registered_visits ON registered_mrn = mrn
    UNION ALL
    SELECT * FROM requests
    JOIN registered_visits ON lower(full_name) LIKE '%' || lower(trim(patient_name, ' ')) || '%'
    WHERE mrn IS NULL AND error_code IS NULL
), picked AS (
    SELECT request_id, visit_id FROM about
    WHERE error_code IS NULL
      AND (coalesce(date_from, '') = '' OR visit_date >= try_cast(date_from AS DATE))
      AND (coalesce(date_to, '') = '' OR visit_date <= try_cast(date_to AS DATE))
    QUALIFY coalesce(last_n_visits, 0) = 0 OR last_n_visits >= row_number() OVER (
        PARTITION BY request_id, person_key
        ORDER BY visit_date DESC, visit_time DESC, visit_id DESC)
)
SELECT request_id,
       if(d.visit_id IS NULL, 0, row_number() OVER (
           PARTITION BY request_id ORDER BY d.mrn NULLS FIRST, d.visit_date DESC, d.visit_id DESC
       )) AS doc_no,
       error_code IS NULL AS success, error_code, d.*
FROM requests
LEFT JOIN picked USING (request_id)
LEFT JOIN history_documents d ON d.visit_id = picked.visit_id
