-- uses: held_visits
SELECT mrn, visit_id, 'Discharge' AS section_type, visit_id::VARCHAR AS source_id,
       strftime(discharge_date, '%Y-%m-%d') AS section_date, discharge_time AS section_time,
       physician_discharged_by_name AS author_name,
       concat_ws(' | ',
                 concat('Kondisi Keluar: ', discharge_condition),
                 concat('Cara Keluar: ', discharge_method),
                 if(trim(discharge_remarks, ' ') <> '', 'Keterangan: ' || discharge_remarks, NULL),
                 strftime(date_of_death, 'Meninggal: %Y-%m-%d ') || coalesce(time_of_death, '')
       ) AS section_text
FROM held_visits WHERE discharge_date IS NOT NULL
