SELECT bigram, count,
    sum(count) OVER (PARTITION BY split_part(bigram, ' ', 1))::BIGINT AS n_first,
    sum(count) OVER (PARTITION BY split_part(bigram, ' ', 2))::BIGINT AS n_second,
    ln(count * sum(count) OVER () / (n_first * n_second)) AS pmi
FROM (SELECT bigram, count(*) AS count FROM stored_bigrams GROUP BY bigram)
QUALIFY count >= 5
