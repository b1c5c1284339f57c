WITH verdicts(check_name, is_bad) AS (
    SELECT 'visit_without_registration',
           NOT EXISTS (FROM registrations r WHERE r.registration_id = v.registration_id)
    FROM visits v
    UNION ALL
    SELECT 'entry_without_visit', visit_id NOT IN (SELECT visit_id FROM visits) FROM chart_entries
    UNION ALL
    SELECT 'order_without_visit', visit_id NOT IN (SELECT visit_id FROM visits) FROM exam_orders
    UNION ALL
    SELECT 'entry_mrn_mismatch', e.mrn <> v.mrn
    FROM chart_entries e LEFT JOIN visits v USING (visit_id)
    UNION ALL
    SELECT 'order_mrn_mismatch', o.mrn <> v.mrn
    FROM exam_orders o LEFT JOIN visits v USING (visit_id)
    UNION ALL
    SELECT 'repeated_entry', row_number() OVER (PARTITION BY kind, entry_id) > 1 FROM chart_entries
    UNION ALL
    SELECT 'result_without_order', NOT EXISTS (
        FROM exam_orders o
        WHERE kind = 'lab' AND transaction_id = charge_transaction_id AND o.item_id = r.item_id)
    FROM lab_results r
    UNION ALL
    SELECT 'line_without_header', if(
        kind = 'imaging',
        NOT EXISTS (FROM imaging_headers WHERE result_id = parent_id),
        NOT EXISTS (FROM chart_entries e WHERE e.kind = l.kind AND entry_id = parent_id))
    FROM detail_lines l
)
SELECT name AS check_name, count(verdicts.check_name) AS table_rows,
       count(*) FILTER (is_bad) AS bad_rows
FROM unnest(['visit_without_registration', 'entry_without_visit', 'order_without_visit',
             'entry_mrn_mismatch', 'order_mrn_mismatch', 'repeated_entry', 'result_without_order',
             'line_without_header']) checks(name)
LEFT JOIN verdicts ON verdicts.check_name = name GROUP BY name
