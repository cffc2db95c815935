WITH latest AS (
    FROM texts
    QUALIFY row_number() OVER (PARTITION BY origin, review_id ORDER BY posted_at DESC NULLS LAST, row_id DESC) = 1
),
edits AS (
    SELECT earlier.unique_id AS old_id, later.delivery_id, if(later.rating > earlier.rating, 'up', 'down') AS direction
    FROM latest AS earlier JOIN latest AS later USING (review_id)
    WHERE earlier.origin = 'stored' AND later.origin = 'feed' AND later.posted_at > earlier.posted_at
        AND earlier.rating <> later.rating AND earlier.rating BETWEEN 1 AND 5 AND later.rating BETWEEN 1 AND 5
),
added AS (
    SELECT direction, bigram, count(DISTINCT review_id) AS n_reviews
    FROM edits JOIN feed_bigrams AS f USING (delivery_id)
    WHERE NOT EXISTS (FROM stored_bigrams AS s WHERE s.unique_id = old_id AND s.bigram = f.bigram)
    GROUP BY ALL
)
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY n_reviews DESC, bigram)::INTEGER AS rank,
    bigram, n_reviews
FROM added
QUALIFY rank <= 50
