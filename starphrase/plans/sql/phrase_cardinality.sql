SELECT if(grouping(rating) = 1, 'all', 'rating') AS level, rating,
    count(*) AS n_pairs,
    count(DISTINCT bigram) AS n_bigrams,
    count(*) FILTER (count = 1) AS n_single,
    coalesce(sum(count), 0)::BIGINT AS n_occurrences,
    count(*) FILTER (place <= 1000) AS n_reported
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, rating NULLS FIRST, bigram) AS place FROM rating_counts)
GROUP BY ROLLUP (rating)
