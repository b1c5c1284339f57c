-- uses: counted_words
WITH RECURSIVE shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM counted_words)
), edits AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word < b.word
    UNION ALL
    SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM counted_words)
), neighbours AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS most
    FROM (FROM edits UNION SELECT other, word FROM edits) near
    JOIN counted_words ON counted_words.word = other
    GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN most >= 5 * n THEN best END AS form,
           CASE WHEN most >= 5 * n THEN most END AS form_n
    FROM counted_words LEFT JOIN neighbours USING (word)
), walks AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL
    SELECT walks.word, forms.word, forms.form FROM walks JOIN forms ON forms.word = next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN walks USING (word) WHERE next IS NULL
