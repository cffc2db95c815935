WITH uses AS (
    SELECT *,
        row_number() OVER (PARTITION BY rating, bigram, review_id ORDER BY coalesce(thumbs_up, 0) DESC) = 1 AS is_best
    FROM stored_bigrams
    WHERE rating IN (1, 5) AND review_id IS NOT NULL
)
SELECT rating, row_number() OVER (PARTITION BY rating ORDER BY count(DISTINCT review_id) DESC, bigram)::INTEGER AS rank,
    bigram, count(DISTINCT review_id) AS n_reviews, count(DISTINCT author_id) AS n_authors,
    count(DISTINCT app_name) AS n_apps, coalesce(sum(thumbs_up) FILTER (is_best), 0)::BIGINT AS votes
FROM uses
GROUP BY rating, bigram
QUALIFY rank <= 200
