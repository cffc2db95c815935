SELECT date_trunc('month', posted_at)::DATE AS month, count(DISTINCT (rating, bigram)) AS n_pairs,
    count(*) AS n_occurrences, count(delivery_id) AS n_added, count(delivery_id) > 0 AS rewritten
FROM all_bigrams
GROUP BY 1
