WITH sides AS (
    SELECT *, sum(a) OVER ()::DOUBLE AS all_a, sum(b) OVER ()::DOUBLE AS all_b
    FROM (
        SELECT bigram, count(*) FILTER (rating = 1) AS a, count(*) FILTER (rating = 5) AS b
        FROM stored_bigrams
        GROUP BY bigram
    )
)
SELECT bigram, a AS n_negative, b AS n_positive,
    ln((b + 0.5) * (all_a - a + 0.5) / ((a + 0.5) * (all_b - b + 0.5))) AS log_odds,
    log_odds / sqrt(1 / (a + 0.5)::DOUBLE + 1 / (b + 0.5)::DOUBLE) AS z,
    CASE WHEN z >= 1.96 THEN 'positive' WHEN z <= -1.96 THEN 'negative' ELSE 'mixed' END AS polarity
FROM sides
WHERE a + b >= 10
