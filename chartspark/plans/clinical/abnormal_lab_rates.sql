WITH tests AS (
    SELECT transaction_id, item_id, date_trunc('month', min(transaction_date))::DATE AS order_month
    FROM exam_orders WHERE kind = 'lab' AND NOT is_deleted AND item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, order_month, item_name, count(DISTINCT transaction_id) AS test_count,
       count(DISTINCT charge_transaction_id) AS resulted_count,
       count(DISTINCT transaction_id)
           FILTER (upper(rtrim(result_flag, ' ')) <> 'N') AS abnormal_count,
       abnormal_count / nullif(resulted_count, 0) AS abnormal_rate
FROM tests
LEFT JOIN (SELECT *, charge_transaction_id AS transaction_id FROM lab_results)
    USING (transaction_id, item_id)
LEFT JOIN item_master USING (item_id)
WHERE order_month IS NOT NULL GROUP BY item_id, order_month, item_name
