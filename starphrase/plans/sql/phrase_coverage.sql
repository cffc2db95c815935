WITH halves AS (
    SELECT app_name, rating, min(rank)::BIGINT AS n_for_half
    FROM (
        FROM app_counts
        QUALIFY 2 * sum(count) OVER (PARTITION BY app_name, rating ORDER BY rank)
            >= sum(count) OVER (PARTITION BY app_name, rating)
    )
    GROUP BY ALL
)
SELECT app_name, rating, count(DISTINCT unique_id) AS n_rows,
    count(DISTINCT unique_id) FILTER (rank <= 10) AS n_covered,
    count(*) FILTER (rank <= 10) / count(*) AS top_share, n_for_half
FROM app_bigrams JOIN app_counts USING (app_name, rating, bigram) JOIN halves USING (app_name, rating)
WHERE origin = 'stored' AND rating BETWEEN 1 AND 5
GROUP BY ALL
