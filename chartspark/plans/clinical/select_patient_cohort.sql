-- uses: section_laboratory
WITH counted AS (
    FROM visits WHERE mrn IS NOT NULL AND visit_date IS NOT NULL AND gc_visit_status <> 'X020^006'
), opened AS (
    SELECT mrn, visit_id AS index_visit_id, visit_date AS index_date, registration_id
    FROM counted
    WHERE visit_id IN (
        SELECT visit_id FROM chart_entries
        WHERE kind = 'diagnosis' AND NOT is_deleted
          AND diagnose_name IN ('Kencing manis', 'Tekanan darah tinggi'))
    QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY visit_date, visit_id) = 1
), judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            FROM registrations r WHERE r.registration_id = o.registration_id AND age_in_year >= 18
        ) THEN 'adult'
        WHEN NOT EXISTS (
            FROM section_laboratory JOIN counted v USING (visit_id)
            WHERE v.mrn = o.mrn AND is_abnormal AND visit_date - index_date BETWEEN -30 AND 90
        ) THEN 'abnormal_lab'
        WHEN EXISTS (
            FROM counted v WHERE v.mrn = o.mrn AND department_id = 'INPATIENT'
                             AND index_date - visit_date BETWEEN 1 AND 365
        ) THEN 'no_prior_stay'
    END AS failed_criterion
    FROM opened o
)
SELECT mrn, index_visit_id, index_date, failed_criterion IS NULL AS is_member, failed_criterion
FROM judged
