-- uses: held_entries
WITH worded AS (
    SELECT *, concat('Racikan: ', compound_drug_name, ' -> ', medication_line) AS compound,
           concat(drug_name, ' ', dose, ' ', dose_unit, ', ', dosing_frequency) AS plain,
           concat(', Rute: ', route, ', Jumlah: ', number_of_dosage, ' ', dosing_unit) AS dispensing
    FROM held_entries WHERE kind = 'prescription'
)
SELECT visit_mrn AS mrn, visit_id, 'Medication' AS section_type, source_id,
       NULL::VARCHAR AS section_date, NULL::VARCHAR AS section_time, NULL::VARCHAR AS author_name,
       if(is_compound, compound, plain || dispensing) AS section_text,
       if(is_compound, compound, plain) AS brief_text
FROM worded
