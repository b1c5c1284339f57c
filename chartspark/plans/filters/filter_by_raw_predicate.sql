WITH checked AS (
    SELECT *, year(transaction_date) = 2025 AND (mrn IS NULL OR paramedic_name IS NULL) AS passes
    FROM exam_orders
)
SELECT filter_name, transaction_id, kind, item_id, visit_id, mrn, transaction_date
FROM (
    SELECT 'alone' AS filter_name, * FROM checked WHERE passes
    UNION ALL
    SELECT 'nested', * FROM checked WHERE (passes OR kind = 'imaging') AND NOT is_deleted
)
