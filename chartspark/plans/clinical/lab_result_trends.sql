WITH measurements AS (
    SELECT DISTINCT o.mrn, o.item_id, fraction_name, transaction_date, transaction_id,
           metric_result_value
    FROM exam_orders o
    JOIN lab_results r ON charge_transaction_id = transaction_id AND r.item_id = o.item_id
    WHERE kind = 'lab' AND NOT is_deleted
)
SELECT *, lag(metric_result_value) OVER series AS previous_value,
       (metric_result_value::DECIMAL(19, 2) - previous_value)::DECIMAL(19, 2) AS value_change,
       (transaction_date - lag(transaction_date) OVER series)::INTEGER AS days_since
FROM measurements WHERE COLUMNS(*) IS NOT NULL
WINDOW series AS (PARTITION BY mrn, item_id, fraction_name
                  ORDER BY transaction_date, transaction_id, metric_result_value)
