-- uses: held_visits
WITH orders AS (
    SELECT DISTINCT * EXCLUDE (recorded_at) FROM exam_orders SEMI JOIN held_visits USING (visit_id)
    WHERE kind = 'lab' AND NOT is_deleted
), printed AS (
    SELECT charge_transaction_id AS transaction_id, item_id, item_display_order AS first,
           fraction_display_order AS second, upper(rtrim(result_flag, ' ')) <> 'N' AS flagged,
           concat(fraction_name, ' = ', coalesce(text_value, metric_result_value::VARCHAR), ' ',
                  metric_unit, if(flagged, printf(' (%s)', result_flag), '')) AS brief,
           coalesce(if(trim(reference_range, ' ') <> '', reference_range, NULL),
                    if(upper(rtrim(gc_lab_test_result_type, ' ')) = 'NUMERIC',
                       concat(min_metric_normal_value, ' - ', max_metric_normal_value),
                       text_normal_value), '') AS normal,
           printf('%s [ref: %s]', brief, normal) AS line
    FROM lab_results
), listed AS (
    SELECT transaction_id, item_id, bool_or(flagged) AS flagged,
           string_agg(line, '; ' ORDER BY first NULLS FIRST, second NULLS FIRST, line) AS lines,
           string_agg(brief, '; ' ORDER BY first NULLS FIRST, second NULLS FIRST, brief) AS briefs
    FROM printed GROUP BY ALL
)
SELECT mrn, visit_id, 'Laboratory' AS section_type, transaction_id::VARCHAR AS source_id,
       strftime(transaction_date, '%Y-%m-%d') AS section_date, transaction_time AS section_time,
       paramedic_name AS author_name, concat(item_name, ': ', lines) AS section_text, item_id,
       flagged IS TRUE AS is_abnormal, concat(item_name, ': ', briefs) AS brief_text
FROM orders LEFT JOIN listed USING (transaction_id, item_id)
