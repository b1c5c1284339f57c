-- uses: held_visits, visit_sections
WITH found AS (SELECT visit_id, list(section_type) AS types FROM visit_sections GROUP BY visit_id)
SELECT coalesce(department_id, 'UNKNOWN') AS department_id,
       date_trunc('month', visit_date)::DATE AS visit_month, count(*) AS visit_count,
       count(*) FILTER ('ChiefComplaint' IN types) AS with_complaint,
       count(*) FILTER ('VitalSign' IN types) AS with_vitals,
       count(*) FILTER ('Diagnosis' IN types) AS with_diagnosis,
       count(*) FILTER ('PhysicianNote' IN types) AS with_physician_note,
       count(*) FILTER (types IS NULL) AS without_sections,
       count(*) FILTER (
           list_has_all(types, ['ChiefComplaint', 'VitalSign', 'Diagnosis', 'PhysicianNote'])
       ) / count(*) AS complete_share
FROM held_visits LEFT JOIN found USING (visit_id) WHERE visit_date IS NOT NULL GROUP BY ALL
