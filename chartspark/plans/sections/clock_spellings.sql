-- Every valid way to type a time of day, and the time it means.
SELECT DISTINCT unnest([
           printf('%d:%02d:%02d', h, m, s),
           printf('%02d:%02d:%02d', h, m, s),
           CASE WHEN s = 0 THEN printf('%d:%02d', h, m) END,
           CASE WHEN s = 0 THEN printf('%02d:%02d', h, m) END
       ]) AS typed,
       printf('%02d:%02d:%02d', h, m, s) AS clock
FROM (SELECT n // 3600 AS h, n // 60 % 60 AS m, n % 60 AS s FROM range(86400) seconds(n))
