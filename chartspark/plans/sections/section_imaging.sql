-- uses: held_visits
WITH listed AS (
    SELECT charge_transaction_id AS transaction_id, item_id,
           array_to_string(list_sort(list(coalesce(test_result, ''))), '; ') AS reports
    FROM detail_lines JOIN (SELECT DISTINCT * FROM imaging_headers) ON result_id = parent_id
    WHERE kind = 'imaging' GROUP BY ALL
)
SELECT mrn, visit_id, 'Imaging' AS section_type, transaction_id::VARCHAR AS source_id,
       strftime(transaction_date, '%Y-%m-%d') AS section_date, transaction_time AS section_time,
       paramedic_name AS author_name, concat(item_name, ': ', reports) AS section_text
FROM exam_orders
SEMI JOIN held_visits USING (visit_id)
LEFT JOIN listed USING (transaction_id, item_id)
WHERE kind = 'imaging' AND NOT is_deleted
