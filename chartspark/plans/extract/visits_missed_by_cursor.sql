-- uses: held_visits
SELECT visit_id, mrn, recorded_at, date_trunc('hour', recorded_at) + INTERVAL 1 HOUR AS missed_at,
       (SELECT max(earlier.visit_id) FROM visits earlier
        WHERE earlier.recorded_at < date_trunc('hour', v.recorded_at)) AS cursor
FROM held_visits v WHERE visit_id > 0 AND visit_id < cursor
