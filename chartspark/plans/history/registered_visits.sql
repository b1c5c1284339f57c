-- uses: held_visits
SELECT v.visit_id, v.visit_date, v.visit_time, r.mrn AS registered_mrn, p.full_name,
       if(r.mrn IS NULL, concat('GUEST-', r.guest_id), r.mrn::VARCHAR) AS person_key
FROM held_visits v
JOIN registrations r USING (registration_id)
LEFT JOIN persons p
  ON p.kind = if(r.mrn IS NULL, 'guest', 'patient') AND p.person_id = coalesce(r.mrn, r.guest_id)
