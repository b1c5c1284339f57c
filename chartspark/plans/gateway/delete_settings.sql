SELECT * FROM setting_parameters ANTI JOIN (
    SELECT * FROM api_requests
    WHERE endpoint = 'settings/delete' AND healthcare_id <> '' AND parameter_code <> ''
) USING (healthcare_id, parameter_code)
