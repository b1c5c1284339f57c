-- The state of every key after each of its calls, worked out one call at a time.
WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY healthcare_id, parameter_code
                                 ORDER BY received_at, request_id) AS step
    FROM api_requests
    WHERE endpoint IN ('settings/insert', 'settings/update', 'settings/delete')
      AND healthcare_id <> '' AND parameter_code <> ''
), states AS (
    SELECT healthcare_id, parameter_code, 0::BIGINT AS step, NULL::BIGINT AS request_id,
           false AS applied, s.healthcare_id IS NOT NULL AS present, NULL::VARCHAR AS value_before,
           parameter_value AS value_after, NULL::BIGINT AS last_applied
    FROM setting_parameters s
    FULL JOIN (SELECT DISTINCT healthcare_id, parameter_code FROM calls)
        USING (healthcare_id, parameter_code)
    UNION ALL
    SELECT healthcare_id, parameter_code, c.step, c.request_id,
           if(endpoint = 'settings/insert', NOT present, present) AS works,
           if(works, endpoint <> 'settings/delete', present), value_after,
           if(works, if(endpoint = 'settings/delete', NULL, parameter_value), value_after),
           if(works, c.request_id, last_applied)
    FROM states JOIN calls c USING (healthcare_id, parameter_code) WHERE c.step = states.step + 1
)
SELECT * FROM states
