SELECT DISTINCT transaction_id, o.item_id, visit_id, mrn, fraction_name, result_flag,
       metric_result_value, text_value
FROM exam_orders o
JOIN lab_results r ON charge_transaction_id = transaction_id AND r.item_id = o.item_id
WHERE kind = 'lab' AND NOT is_deleted AND upper(rtrim(result_flag, ' ')) <> 'N'
