-- uses: extract_visit_documents
WITH tokens AS (
    SELECT visit_id, lower(unnest(regexp_extract_all(section.section_text, '[A-Za-z0-9]+'))) AS word
    FROM (SELECT visit_id, unnest(sections) AS section FROM extract_visit_documents)
), collection AS (
    SELECT visit_id, mrn, count(word) AS token_count, avg(count(word)) OVER () AS mean_count,
           count(*) OVER () AS total
    FROM extract_visit_documents LEFT JOIN tokens USING (visit_id) GROUP BY visit_id, mrn
), hits AS (
    SELECT visit_id, count(*)::DOUBLE AS f, (count(*) OVER (PARTITION BY word))::DOUBLE AS n
    FROM tokens WHERE word IN ('sesak', 'demam', 'menggigil') GROUP BY visit_id, word
), scored AS (
    SELECT visit_id, mrn, token_count,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * token_count / mean_count))) AS score
    FROM hits JOIN collection USING (visit_id) GROUP BY ALL
)
SELECT visit_id, row_number() OVER (ORDER BY round(score, 6) DESC, visit_id)::INTEGER AS hit_rank,
       mrn, token_count, score
FROM scored QUALIFY hit_rank <= 100
