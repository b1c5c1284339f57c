-- uses: requested_item_types, validate_api_requests
WITH catalog AS (
    SELECT gc_item_type, list(struct_pack(item_id, item_name) ORDER BY item_id) AS items
    FROM item_master WHERE NOT is_deleted GROUP BY gc_item_type
)
SELECT request_id, error_code, gc_item_type,
       if(error_code IS NULL, coalesce(items, []), NULL) AS catalog_items
FROM requested_item_types
JOIN validate_api_requests USING (request_id)
LEFT JOIN catalog USING (gc_item_type)
