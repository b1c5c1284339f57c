SELECT request_id, visit_id, gc_visit_status <> 'X020^006' AS is_held
FROM api_requests JOIN visits ON visit_id > coalesce(last_visit_id, 0)
WHERE endpoint = 'extract/get'
QUALIFY page_limit IS NULL
     OR page_limit >= row_number() OVER (PARTITION BY request_id ORDER BY visit_id)
