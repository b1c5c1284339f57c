-- uses: held_visits, follow_up_adherence
WITH RECURSIVE links(a, b) AS (
    SELECT x.visit_id, y.visit_id FROM held_visits x JOIN held_visits y USING (registration_id)
    UNION SELECT visit_id, return_visit_id FROM follow_up_adherence
    UNION SELECT return_visit_id, visit_id FROM follow_up_adherence
), reach(visit_id, reached) AS (
    SELECT visit_id, visit_id FROM held_visits
    UNION SELECT visit_id, b FROM reach JOIN links ON a = reached WHERE b IS NOT NULL
)
SELECT reach.visit_id, min(reached) AS episode_id, count(*) AS episode_visits,
       min(visit_date) AS first_date, max(visit_date) AS last_date
FROM reach JOIN held_visits v ON v.visit_id = reached GROUP BY reach.visit_id
