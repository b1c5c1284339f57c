-- uses: replayed_settings
SELECT healthcare_id, parameter_code, value_after AS parameter_value, last_applied AS request_id
FROM replayed_settings
QUALIFY step = max(step) OVER (PARTITION BY healthcare_id, parameter_code) AND present
