-- uses: validate_api_requests
WITH details AS (
    SELECT registration_id,
           struct_pack(registration_no, mrn, guest_id, gc_triage, is_pregnant, age_in_year) AS found
    FROM registrations
), consults AS (
    SELECT registration_id,
           list(struct_pack(visit_id, visit_date, gc_visit_status, business_partner_name,
                            customer_type) ORDER BY visit_id) AS items
    FROM visits GROUP BY registration_id
)
SELECT request_id, registration_id, error_code, if(error_code IS NULL, found, NULL) AS registration,
       if(error_code IS NULL, coalesce(items, []), NULL) AS consult_visits
FROM api_requests
JOIN validate_api_requests USING (request_id, endpoint)
LEFT JOIN details USING (registration_id)
LEFT JOIN consults USING (registration_id)
WHERE endpoint = 'registration/get'
