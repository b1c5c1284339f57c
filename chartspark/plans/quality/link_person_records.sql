-- DuckDB counts edits in bytes, so each pair of names is first respelt with one byte per letter.
WITH RECURSIVE records AS (
    SELECT kind, person_id, date_of_birth,
           row_number() OVER (ORDER BY kind <> 'patient', person_id, kind) AS seniority,
           string_split(trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' '), '') AS letters
    FROM persons
), links AS (
    SELECT x.seniority AS a, y.seniority AS b
    FROM records x JOIN records y USING (date_of_birth)
    WHERE date_of_birth <> DATE '1900-01-01' AND len(x.letters) >= 5 AND len(y.letters) >= 5
      AND 2 >= levenshtein(
          array_to_string([chr(list_position(x.letters || y.letters, c)) FOR c IN x.letters], ''),
          array_to_string([chr(list_position(x.letters || y.letters, c)) FOR c IN y.letters], ''))
), reach(seniority, reached) AS (
    SELECT seniority, seniority FROM records
    UNION SELECT seniority, b FROM reach JOIN links ON a = reached
), grouped AS (
    SELECT seniority, min(reached) AS master, count(*) AS group_size FROM reach GROUP BY seniority
)
SELECT r.kind, r.person_id, m.kind AS master_kind, m.person_id AS master_id, group_size
FROM records r JOIN grouped USING (seniority) JOIN records m ON m.seniority = master
