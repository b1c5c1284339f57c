SELECT request_id, lower(regexp_replace(item_type, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS name,
       'X001^00' || list_position(['pelayanan', 'obat', 'alkes', 'lab', 'radiologi',
                                   'penunjang_medis', 'mcu', 'non_medis', 'gizi'],
                                  name) AS gc_item_type
FROM api_requests WHERE endpoint = 'catalog/list'
