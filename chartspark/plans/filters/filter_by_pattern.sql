SELECT filter_name, kind, entry_id, visit_id
FROM chart_entries
JOIN (VALUES ('ordered', '%SESAK%memburuk%'), ('prefix', '_emam%'), ('quote', '%jum''at%'),
             ('suffix', '%infus.')) patterns(filter_name, pattern)
  ON note_text ILIKE pattern
