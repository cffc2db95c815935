SELECT app_name, rating, count(*) AS n_rows,
    list(n ORDER BY n)[(50 * n_rows + 99) // 100] AS p50,
    list(n ORDER BY n)[(90 * n_rows + 99) // 100] AS p90,
    list(n ORDER BY n)[(99 * n_rows + 99) // 100] AS p99,
    max(n) AS max_words
FROM (SELECT *, len(words)::INTEGER AS n FROM stored)
WHERE rating BETWEEN 1 AND 5 AND content IS NOT NULL AND app_name IS NOT NULL
GROUP BY app_name, rating
