WITH latest AS (
    FROM feed
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY posted_at DESC NULLS LAST, delivery_id DESC) = 1
)
SELECT app_name, rating,
    row_number() OVER (PARTITION BY app_name, rating ORDER BY count(*) DESC, bigram)::INTEGER AS rank,
    bigram, count(*) AS count
FROM app_bigrams SEMI JOIN latest USING (delivery_id)
GROUP BY app_name, rating, bigram
QUALIFY rank <= 10
