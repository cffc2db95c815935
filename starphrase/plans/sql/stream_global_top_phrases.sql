SELECT rating, bigram, count(*) AS count
FROM feed_bigrams
GROUP BY ALL
ORDER BY count DESC, rating NULLS FIRST, bigram
LIMIT 1000
