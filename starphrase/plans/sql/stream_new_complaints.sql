SELECT app_name, bigram, count(DISTINCT review_id) AS n_reviews, min(fetched_at) AS first_seen_at
FROM feed_bigrams ANTI JOIN (FROM stored_bigrams WHERE rating = 1) USING (app_name, bigram)
WHERE rating = 1 AND app_name IS NOT NULL
GROUP BY app_name, bigram
HAVING n_reviews >= 2
