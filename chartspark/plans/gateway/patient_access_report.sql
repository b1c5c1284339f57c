-- uses: patient_history_batch, requested_visits
WITH disclosures AS (
    SELECT request_id, visit_id FROM patient_history_batch WHERE doc_no > 0
    UNION ALL
    SELECT request_id, visit_id FROM requested_visits WHERE is_held
)
SELECT visits.mrn,
       count(DISTINCT request_id) FILTER (endpoint = 'history/get') AS history_calls,
       count(DISTINCT request_id) FILTER (endpoint = 'extract/get') AS extract_calls,
       count(DISTINCT disclosures.visit_id) AS visits_disclosed, count(request_id) AS documents_sent,
       min(received_at) AS first_access_at, max(received_at) AS last_access_at
FROM visits LEFT JOIN disclosures USING (visit_id) LEFT JOIN api_requests USING (request_id)
WHERE visits.mrn IS NOT NULL
GROUP BY visits.mrn
