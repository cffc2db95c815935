WITH feed_report AS (
    SELECT rating, bigram, row_number() OVER (ORDER BY count(*) DESC, rating NULLS FIRST, bigram)::INTEGER AS new_rank,
        count(*) AS new_count
    FROM feed_bigrams
    GROUP BY rating, bigram
    QUALIFY new_rank <= 1000
)
SELECT coalesce(g.rating, f.rating) AS rating, coalesce(g.bigram, f.bigram) AS bigram,
    report_rank AS old_rank, count AS old_count, new_rank, new_count,
    CASE
        WHEN old_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        WHEN new_rank < old_rank THEN 'rose'
        WHEN new_rank > old_rank THEN 'fell'
        ELSE 'same'
    END AS movement
FROM global_report AS g FULL JOIN feed_report AS f ON g.rating IS NOT DISTINCT FROM f.rating AND g.bigram = f.bigram
