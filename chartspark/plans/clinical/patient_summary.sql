-- uses: held_visits, held_entries
WITH diagnosed AS (
    SELECT visit_mrn AS person_id, list_sort(list(DISTINCT trim(diagnose_name, ' '))) AS items
    FROM held_entries
    WHERE kind = 'diagnosis' AND NOT is_deleted AND trim(diagnose_name, ' ') NOT IN ('', '-')
    GROUP BY ALL
), allergic AS (
    SELECT mrn AS person_id, list_sort(list(DISTINCT trim(allergen, ' '))) AS items
    FROM chart_entries
    WHERE kind = 'allergy' AND is_deleted IS NOT TRUE AND trim(allergen, ' ') NOT IN ('', '-')
    GROUP BY ALL
)
SELECT person_id AS mrn, full_name, count(visit_id) AS visit_count,
       count(*) FILTER (department_id = 'INPATIENT') AS inpatient_count,
       min(visit_date) AS first_visit_date, max(visit_date) AS last_visit_date,
       coalesce(diagnosed.items, []) AS diagnoses, coalesce(allergic.items, []) AS allergens
FROM persons
LEFT JOIN diagnosed USING (person_id)
LEFT JOIN allergic USING (person_id)
LEFT JOIN held_visits v ON v.mrn = person_id
WHERE kind = 'patient' GROUP BY ALL
