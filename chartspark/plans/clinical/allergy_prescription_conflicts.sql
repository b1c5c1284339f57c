-- uses: held_entries
WITH allergies AS (
    SELECT mrn, lower(trim(allergen, ' ')) AS substance, recorded_at FROM chart_entries
    WHERE kind = 'allergy' AND is_deleted IS NOT TRUE AND length(substance) >= 3
)
SELECT entry_id, substance AS allergen, visit_id, a.mrn,
       if(is_compound, medication_line, drug_name) AS drug_text,
       bool_or(a.recorded_at <= p.recorded_at) AS known_before
FROM held_entries p JOIN allergies a ON a.mrn = p.visit_mrn
WHERE kind = 'prescription' AND contains(lower(drug_text), substance) GROUP BY ALL
