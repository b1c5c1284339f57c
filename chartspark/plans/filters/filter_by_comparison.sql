SELECT 'eq' AS filter_name, visit_id FROM visits WHERE department_id = 'INPATIENT'
UNION ALL SELECT 'ne', visit_id FROM visits WHERE class_name <> 'Non Kelas'
UNION ALL SELECT 'gt', visit_id FROM visits WHERE los_in_day > 7
UNION ALL SELECT 'ge', visit_id FROM visits WHERE visit_date >= DATE '2026-03-01'
UNION ALL SELECT 'lt', visit_id FROM visits WHERE date_of_birth < DATE '1950-01-01'
UNION ALL SELECT 'le', visit_id FROM visits WHERE visit_time <= '07:30'
UNION ALL SELECT 'flag', visit_id FROM visits WHERE is_palliative_care
UNION ALL SELECT 'quote', visit_id FROM visits WHERE patient_name = 'x'' OR ''1''=''1'
