SELECT charge_transaction_id, item_id, fraction_name, metric_result_value, metric_unit, result_flag
FROM lab_results
WHERE (result_flag IN ('HH', 'LL') OR (result_flag = 'H' AND metric_result_value >= 20))
  AND metric_unit ILIKE '%/dl' AND fraction_display_order <> 2
