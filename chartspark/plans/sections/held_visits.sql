SELECT * FROM visits WHERE gc_visit_status <> 'X020^006'
