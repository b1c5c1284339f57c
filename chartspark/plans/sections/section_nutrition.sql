-- uses: held_entries
WITH meals AS (
    SELECT parent_id AS entry_id,
           printf('%s: %s', coalesce(meal_time, 'Makan'), coalesce(meal_plan_name, '-')) AS meal
    FROM detail_lines WHERE kind = 'nutrition'
), menus AS (
    SELECT entry_id, string_agg(meal, ', ' ORDER BY meal) AS menu FROM meals GROUP BY ALL
)
SELECT visit_mrn AS mrn, visit_id, 'Nutrition' AS section_type, source_id, section_date,
       section_time, author_name,
       printf('Instruksi Gizi: Kalori %s kkal, Protein %s g | Menu: %s',
              coalesce(number_of_calories::VARCHAR, '-'), coalesce(number_of_protein::VARCHAR, '-'),
              coalesce(menu, '')) AS section_text
FROM held_entries LEFT JOIN menus USING (entry_id) WHERE kind = 'nutrition' AND void_reason IS NULL
