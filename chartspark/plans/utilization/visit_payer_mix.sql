-- uses: visit_header
WITH labelled AS (
    SELECT mrn, is_bpjs, coalesce(strftime(visit_date, '%Y-%m'), 'UNKNOWN') AS month,
           coalesce(department_id, 'UNKNOWN') AS department
    FROM visit_header
)
SELECT (grouping(month) + grouping(department))::INTEGER AS total_level,
       coalesce(month, 'ALL') AS visit_month, coalesce(department, 'ALL') AS department_id,
       count(*) AS visit_count, count(*) FILTER (mrn IS NULL) AS guest_visits,
       count(DISTINCT mrn) AS patient_count, count(*) FILTER (is_bpjs = 1) AS bpjs_visits,
       avg(is_bpjs) AS bpjs_share
FROM labelled GROUP BY ROLLUP (month, department)
