-- uses: held_visits
WITH stays AS (SELECT * FROM held_visits WHERE department_id = 'INPATIENT' AND mrn IS NOT NULL)
SELECT s.visit_id, s.mrn, s.discharge_date, n.visit_id IS NOT NULL AS is_readmitted,
       n.visit_id AS readmission_visit_id,
       (n.visit_date - s.discharge_date)::INTEGER AS days_to_readmission
FROM stays s
LEFT JOIN stays n
  ON n.mrn = s.mrn AND n.visit_date BETWEEN s.discharge_date + 1 AND s.discharge_date + 30
WHERE s.discharge_date >= s.visit_date AND s.date_of_death IS NULL
QUALIFY row_number() OVER (PARTITION BY s.visit_id ORDER BY n.visit_date, n.visit_id) = 1
