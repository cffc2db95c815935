WITH ranked AS (
    SELECT month, rating,
        row_number() OVER (PARTITION BY month, rating ORDER BY count(*) DESC, bigram)::INTEGER AS rank,
        bigram, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY month, rating) AS share
    FROM (SELECT *, date_trunc('month', posted_at)::DATE AS month FROM stored_bigrams)
    WHERE rating IN (1, 5) AND month IS NOT NULL
    GROUP BY month, rating, bigram
)
SELECT later.*, coalesce(earlier.count, 0) AS prev_count, earlier.rank AS prev_rank
FROM ranked AS later
LEFT JOIN ranked AS earlier
    ON earlier.month + INTERVAL 1 MONTH = later.month AND earlier.rating = later.rating
        AND earlier.bigram = later.bigram
WHERE later.rank <= 10
