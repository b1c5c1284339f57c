-- uses: held_visits
SELECT e.*, v.mrn AS visit_mrn, e.entry_id::VARCHAR AS source_id,
       strftime(e.entry_date, '%Y-%m-%d') AS section_date, e.entry_time AS section_time,
       e.paramedic_name AS author_name
FROM chart_entries e JOIN held_visits v USING (visit_id)
