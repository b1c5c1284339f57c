-- uses: numeric_vital_signs
WITH latest AS (
    SELECT DISTINCT ON (visit_id, label) * FROM numeric_vital_signs
    WHERE label IN ('Nadi', 'Suhu', 'Sistolik', 'Diastolik', 'Napas', 'SpO2')
    ORDER BY entry_date DESC, clock DESC, entry_id DESC, value DESC
)
SELECT visit_id,
       any_value(value) FILTER (label = 'Nadi') AS pulse,
       any_value(value) FILTER (label = 'Suhu') AS temperature,
       any_value(value) FILTER (label = 'Sistolik') AS systolic,
       any_value(value) FILTER (label = 'Diastolik') AS diastolic,
       any_value(value) FILTER (label = 'Napas') AS breathing_rate,
       any_value(value) FILTER (label = 'SpO2') AS oxygen_saturation
FROM latest GROUP BY visit_id
