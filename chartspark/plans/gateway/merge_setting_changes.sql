-- uses: replayed_settings
SELECT request_id, endpoint, r.healthcare_id, r.parameter_code,
       CASE WHEN applied IS NULL THEN 'rejected' WHEN applied THEN 'applied'
            WHEN endpoint = 'settings/insert' THEN 'duplicate_key' ELSE 'not_found' END AS outcome,
       if(applied, 1, 0) AS rows_affected, value_before, value_after
FROM api_requests r LEFT JOIN replayed_settings USING (request_id)
WHERE endpoint IN ('settings/insert', 'settings/update', 'settings/delete')
