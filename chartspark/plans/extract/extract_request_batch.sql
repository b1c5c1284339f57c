-- uses: requested_visits, timed_sections
WITH sizes AS (
    SELECT visit_id, count(*) AS sections, sum(length(coalesce(brief_text, section_text))) AS letters
    FROM timed_sections GROUP BY visit_id
), calls AS (
    SELECT request_id, last_visit_id, coalesce(page_limit > 0, true) AS success
    FROM api_requests WHERE endpoint = 'extract/get'
), pages AS (
    SELECT request_id, coalesce(max(visit_id), last_visit_id, 0) AS next_cursor,
           count(visit_id) AS visit_count, count(*) FILTER (is_held) AS document_count,
           coalesce(sum(sections), 0)::BIGINT AS section_count,
           coalesce(sum(letters), 0)::BIGINT AS text_length
    FROM calls LEFT JOIN requested_visits USING (request_id) LEFT JOIN sizes USING (visit_id)
    WHERE success GROUP BY request_id, last_visit_id
)
SELECT request_id, success, if(success, NULL, 'bad_limit') AS error_code,
       pages.* EXCLUDE (request_id)
FROM calls LEFT JOIN pages USING (request_id)
