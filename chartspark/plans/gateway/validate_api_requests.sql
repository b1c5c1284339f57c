-- uses: requested_item_types
WITH checked AS (
    SELECT request_id, endpoint, CASE
        WHEN endpoint = 'history/get' THEN CASE
            WHEN mrn IS NULL AND coalesce(trim(patient_name, ' '), '') = '' THEN 'missing_identity'
            WHEN mrn <= 0 THEN 'bad_mrn'
            WHEN date_from <> '' AND (length(date_from) <> 10
                 OR try_cast(date_from AS DATE)::VARCHAR IS DISTINCT FROM date_from)
                THEN 'bad_date_from'
            WHEN date_to <> '' AND (length(date_to) <> 10
                 OR try_cast(date_to AS DATE)::VARCHAR IS DISTINCT FROM date_to)
                THEN 'bad_date_to'
            WHEN last_n_visits < 0 THEN 'bad_last_n' END
        WHEN endpoint = 'extract/get' THEN CASE WHEN page_limit <= 0 THEN 'bad_limit' END
        WHEN endpoint = 'catalog/list' THEN CASE
            WHEN coalesce(name, '') = '' THEN 'missing_item_type'
            WHEN gc_item_type IS NULL THEN 'invalid_item_type' END
        WHEN endpoint = 'registration/get' THEN CASE
            WHEN coalesce(registration_id, 0) = 0 THEN 'missing_registration_id' END
        WHEN endpoint = 'settings/list' THEN CASE
            WHEN regexp_full_match(coalesce(healthcare_id, ''), '[[:space:]]*')
                THEN 'missing_healthcare_id'
            WHEN coalesce(len(parameter_codes), 0) = 0 THEN 'missing_parameter_codes' END
        WHEN endpoint IN ('settings/get', 'settings/insert', 'settings/update', 'settings/delete')
        THEN CASE
            WHEN coalesce(healthcare_id, '') = '' THEN 'missing_healthcare_id'
            WHEN coalesce(parameter_code, '') = '' THEN 'missing_parameter_code' END
        ELSE 'unknown_endpoint' END AS error_code
    FROM api_requests LEFT JOIN requested_item_types USING (request_id)
)
SELECT request_id, endpoint,
       CASE WHEN error_code IS NULL THEN 200 WHEN error_code = 'unknown_endpoint' THEN 404
            ELSE 400 END AS status_code,
       error_code
FROM checked
