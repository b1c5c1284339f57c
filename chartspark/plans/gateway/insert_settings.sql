SELECT *, NULL::BIGINT AS request_id FROM setting_parameters
UNION ALL
SELECT healthcare_id, parameter_code, parameter_value, request_id
FROM api_requests ANTI JOIN setting_parameters USING (healthcare_id, parameter_code)
WHERE endpoint = 'settings/insert' AND healthcare_id <> '' AND parameter_code <> ''
QUALIFY row_number() OVER (PARTITION BY healthcare_id, parameter_code
                           ORDER BY received_at, request_id) = 1
