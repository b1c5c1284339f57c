WITH winners AS (
    SELECT * FROM api_requests
    WHERE endpoint = 'settings/update' AND healthcare_id <> '' AND parameter_code <> ''
    QUALIFY row_number() OVER (PARTITION BY healthcare_id, parameter_code
                               ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT healthcare_id, parameter_code,
       if(request_id IS NULL, s.parameter_value, winners.parameter_value) AS parameter_value,
       request_id
FROM setting_parameters s LEFT JOIN winners USING (healthcare_id, parameter_code)
