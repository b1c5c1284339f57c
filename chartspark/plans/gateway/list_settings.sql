-- uses: validate_api_requests
SELECT request_id, error_code,
       if(error_code IS NULL, coalesce((
           SELECT list(struct_pack(s.parameter_code, s.parameter_value) ORDER BY s.parameter_code)
           FROM setting_parameters s
           WHERE s.healthcare_id = r.healthcare_id
             AND list_contains(r.parameter_codes, s.parameter_code)), []), NULL) AS settings
FROM api_requests r JOIN validate_api_requests USING (request_id, endpoint)
WHERE endpoint = 'settings/list'
