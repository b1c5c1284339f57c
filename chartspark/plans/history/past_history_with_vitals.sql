WITH past AS (
    SELECT visit_id, list(struct_pack(entry_id, past_medical_summary) ORDER BY entry_id) AS items
    FROM (SELECT DISTINCT * FROM chart_entries WHERE kind = 'past_medical') GROUP BY visit_id
), signs AS (
    SELECT visit_id,
           list(struct_pack(parent_id, vital_sign_label, vital_sign_value, value_unit, is_deleted)
                ORDER BY parent_id, vital_sign_label NULLS FIRST, vital_sign_value NULLS FIRST,
                         value_unit NULLS FIRST, is_deleted NULLS FIRST) AS items
    FROM detail_lines
    JOIN (SELECT DISTINCT visit_id, entry_id AS parent_id, kind FROM chart_entries)
        USING (parent_id, kind)
    WHERE kind = 'vitals' GROUP BY visit_id
)
SELECT visit_id, mrn, coalesce(past.items, []) AS past_medical,
       coalesce(signs.items, []) AS vital_signs
FROM visits LEFT JOIN past USING (visit_id) LEFT JOIN signs USING (visit_id) WHERE mrn IS NOT NULL
