-- uses: held_visits
SELECT kind, transaction_id, item_id, visit_id, min(transaction_date) AS ordered_on,
       (DATE '2026-09-30' - ordered_on)::INTEGER AS days_waiting
FROM exam_orders o SEMI JOIN held_visits USING (visit_id)
WHERE NOT is_deleted AND item_id IS NOT NULL AND CASE kind
    WHEN 'lab' THEN NOT EXISTS (
        FROM lab_results r WHERE charge_transaction_id = transaction_id AND r.item_id = o.item_id)
    WHEN 'imaging' THEN NOT EXISTS (
        FROM detail_lines l JOIN imaging_headers ON result_id = parent_id
        WHERE l.kind = 'imaging' AND charge_transaction_id = transaction_id
          AND l.item_id = o.item_id)
    END
GROUP BY kind, transaction_id, item_id, visit_id
