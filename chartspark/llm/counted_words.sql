-- uses: spelled_words
SELECT word, count(*) AS n FROM spelled_words WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
