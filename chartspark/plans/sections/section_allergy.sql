-- uses: held_visits
WITH allergies AS (
    SELECT mrn, string_agg(allergen, '; ' ORDER BY allergen) AS allergens
    FROM chart_entries WHERE kind = 'allergy' AND is_deleted IS NOT TRUE GROUP BY mrn
)
SELECT mrn, visit_id, 'Allergy' AS section_type, NULL::VARCHAR AS source_id,
       NULL::VARCHAR AS section_date, NULL::VARCHAR AS section_time, NULL::VARCHAR AS author_name,
       concat('Alergi: ', allergens) AS section_text
FROM held_visits JOIN allergies USING (mrn)
