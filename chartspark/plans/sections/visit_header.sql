-- uses: held_visits, clock_spellings
WITH payers AS (
    SELECT registration_no,
           (count(*) FILTER (
               upper(business_partner_name) LIKE '%BPJS KESEHATAN%'
               AND upper(rtrim(customer_type, ' ')) = 'BPJS') > 0)::INTEGER AS is_bpjs
    FROM visits GROUP BY registration_no
), check_ins AS (
    SELECT DISTINCT ON (registration_no) registration_no, gc_triage, is_pregnant, age_in_year
    FROM registrations ORDER BY registration_id
)
SELECT visit_id, registration_id, registration_no, mrn, patient_name, date_of_birth, gender,
       visit_date, visit_time, department_id, service_unit_name,
       paramedic_name AS attending_physician_name, class_name, gc_visit_status, gc_case_type,
       case_type AS case_type_text, visit_reason, hospitalization_indication,
       physician_name AS dpjp_name, discharge_date, discharge_time, gc_discharge_condition,
       discharge_condition AS discharge_condition_text, gc_discharge_method,
       discharge_method AS discharge_method_text, discharge_remarks, date_of_death, time_of_death,
       los_in_day, referrer_name, referral_to_name, is_preventive_care, is_curative_care,
       is_rehabilitation_care, is_palliative_care, gc_triage AS triage_level,
       is_pregnant AS is_pregnant_patient, age_in_year, is_bpjs,
       strftime(visit_date, '%Y-%m-%dT')
           || if(trim(visit_time, ' ') = '', '00:00:00', clock) AS registration_date
FROM held_visits
LEFT JOIN payers USING (registration_no)
LEFT JOIN check_ins USING (registration_no)
LEFT JOIN clock_spellings ON typed = trim(visit_time, ' ')
