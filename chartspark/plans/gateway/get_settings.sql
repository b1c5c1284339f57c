-- uses: validate_api_requests
SELECT request_id, r.healthcare_id, r.parameter_code, error_code,
       error_code IS NULL AND s.healthcare_id IS NOT NULL AS is_found,
       if(is_found, s.parameter_value, NULL) AS parameter_value
FROM api_requests r
JOIN validate_api_requests USING (request_id, endpoint)
LEFT JOIN setting_parameters s USING (healthcare_id, parameter_code)
WHERE endpoint = 'settings/get'
