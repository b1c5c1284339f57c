-- uses: held_visits, numeric_vital_signs
WITH dated AS (
    SELECT visit_id, mrn, visit_date FROM held_visits
    WHERE mrn IS NOT NULL AND visit_date IS NOT NULL
), weighings AS (
    SELECT * FROM numeric_vital_signs SEMI JOIN dated USING (visit_id) WHERE label = 'Berat Badan'
)
SELECT p.entry_id, v.visit_id, v.mrn, drug_name, dose, w.value AS weight, w.entry_date AS weighed_on
FROM chart_entries p
JOIN dated v USING (visit_id)
LEFT JOIN weighings w ON w.visit_mrn = v.mrn AND w.entry_date <= v.visit_date
WHERE p.kind = 'prescription'
QUALIFY row_number() OVER (PARTITION BY p.entry_id
                           ORDER BY w.entry_date DESC, w.entry_id DESC, w.value DESC) = 1
