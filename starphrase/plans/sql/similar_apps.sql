WITH vectors AS (
    SELECT app_name, bigram, count(*) AS n, sqrt(sum(count(*) * count(*)) OVER (PARTITION BY app_name)) AS norm
    FROM stored_bigrams
    WHERE rating = 1
    GROUP BY app_name, bigram
),
pairs AS (
    SELECT a.app_name, b.app_name AS other_app, sum(a.n * b.n) / max(a.norm * b.norm) AS cosine, count(*) AS n_shared
    FROM vectors AS a JOIN vectors AS b USING (bigram)
    WHERE a.app_name <> b.app_name
    GROUP BY ALL
)
SELECT app_name, row_number() OVER (PARTITION BY app_name ORDER BY round(cosine, 9) DESC, other_app)::INTEGER AS rank,
    other_app, cosine, n_shared
FROM pairs
QUALIFY rank <= 5
