SELECT 'texts' AS filter_name, visit_id FROM visits
WHERE department_id IN ('EMERGENCY', 'DIAGNOSTIC', 'inpatient')
UNION ALL SELECT 'numbers', visit_id FROM visits WHERE los_in_day IN (3, 5, 14)
UNION ALL SELECT 'scalar', visit_id FROM visits WHERE class_name = 'Utama'
