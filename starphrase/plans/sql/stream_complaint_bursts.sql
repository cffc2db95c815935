WITH mentions AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY app_name, bigram ORDER BY posted_at) + INTERVAL 24 HOUR
        AS after_gap
    FROM (SELECT DISTINCT delivery_id, app_name, bigram, posted_at FROM feed_bigrams WHERE rating = 1)
    WHERE app_name IS NOT NULL AND posted_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY app_name, bigram ORDER BY posted_at) AS episode
        FROM mentions
)
SELECT app_name, bigram, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS n_rows
FROM numbered
GROUP BY app_name, bigram, episode
HAVING n_rows >= 2
