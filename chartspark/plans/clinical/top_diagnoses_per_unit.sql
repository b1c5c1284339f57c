-- uses: held_visits
WITH counted AS (
    SELECT service_unit_name, year(visit_date)::INTEGER AS visit_year,
           lower(trim(diagnose_name, ' ')) AS diagnosis, count(DISTINCT visit_id) AS visit_count,
           count(DISTINCT v.mrn) AS patient_count
    FROM chart_entries JOIN held_visits v USING (visit_id)
    WHERE kind = 'diagnosis' AND NOT is_deleted AND service_unit_name IS NOT NULL
      AND visit_date IS NOT NULL AND diagnosis <> ''
    GROUP BY ALL
)
SELECT service_unit_name, visit_year,
       row_number() OVER (PARTITION BY service_unit_name, visit_year
                          ORDER BY visit_count DESC, diagnosis)::INTEGER AS diagnosis_rank,
       diagnosis, visit_count, patient_count
FROM counted QUALIFY diagnosis_rank <= 10
