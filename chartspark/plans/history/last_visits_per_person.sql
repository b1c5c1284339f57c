-- uses: registered_visits
SELECT visit_id, person_key,
       row_number() OVER (PARTITION BY person_key
                          ORDER BY visit_date DESC, visit_time DESC, visit_id DESC
       )::INTEGER AS visit_rank,
       visit_date, visit_time
FROM registered_visits QUALIFY visit_rank <= 3
