SELECT app_name, count(*) AS n_rows, count(DISTINCT author_id) AS n_authors, max(n) / count(*) AS top_author_share,
    avg(rating) AS mean_by_review, sum(rating / n) / n_authors AS mean_by_author
FROM (
    SELECT *, count(*) OVER (PARTITION BY app_name, author_id) AS n
    FROM stored
    WHERE rating BETWEEN 1 AND 5 AND app_name IS NOT NULL AND author_id IS NOT NULL
)
GROUP BY app_name
