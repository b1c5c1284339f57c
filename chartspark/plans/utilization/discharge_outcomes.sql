-- uses: held_visits
SELECT coalesce(service_unit_name, 'UNKNOWN') AS service_unit_name,
       date_trunc('quarter', discharge_date)::DATE AS quarter_start, count(*) AS discharges,
       count(date_of_death) AS deaths, avg(los_in_day) FILTER (los_in_day >= 0) AS mean_los,
       median(los_in_day) FILTER (los_in_day >= 0) AS median_los,
       max(los_in_day) FILTER (los_in_day >= 0) AS max_los
FROM held_visits WHERE department_id = 'INPATIENT' AND discharge_date IS NOT NULL GROUP BY ALL
