-- uses: held_visits
WITH stay_days AS (
    SELECT coalesce(service_unit_name, 'UNKNOWN') AS service_unit_name, visit_date, discharge_date,
           unnest(generate_series(DATE '2024-10-01', DATE '2026-09-30', INTERVAL 1 DAY))::DATE
               AS census_date
    FROM held_visits
    WHERE department_id = 'INPATIENT' AND coalesce(discharge_date, visit_date) >= visit_date
)
SELECT service_unit_name, census_date, count(*) FILTER (visit_date = census_date) AS admissions,
       count(*) FILTER (discharge_date = census_date) AS discharges,
       count(*) FILTER (visit_date <= census_date
                        AND (discharge_date IS NULL OR discharge_date > census_date)
       ) AS occupied_beds
FROM stay_days GROUP BY ALL
