-- uses: held_visits, held_entries
SELECT entry_id, a.visit_id, visit_mrn AS mrn, entry_date AS due_date,
       r.visit_id AS return_visit_id, (r.visit_date - entry_date)::INTEGER AS days_late,
       CASE WHEN days_late = 0 THEN 'on_time' WHEN days_late > 0 THEN 'late'
            WHEN entry_date + 7 > DATE '2026-09-30' THEN 'pending' ELSE 'missed' END AS outcome
FROM held_entries a
LEFT JOIN held_visits r
  ON r.mrn = visit_mrn AND r.visit_id <> a.visit_id
 AND r.visit_date BETWEEN entry_date AND entry_date + 7
WHERE kind = 'appointment' AND visit_mrn IS NOT NULL AND entry_date IS NOT NULL
  AND gc_appointment_status NOT IN ('0278^001', '0278^004')
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY r.visit_date, r.visit_id) = 1
