WITH versions AS (
    SELECT origin, row_id,
        origin = 'stored' AND row_number() OVER (
            PARTITION BY review_id, origin ORDER BY posted_at DESC NULLS LAST, row_id DESC
        ) = 1 AS was_current,
        row_number() OVER (PARTITION BY review_id ORDER BY posted_at DESC NULLS LAST, origin, row_id DESC) = 1
            AS is_current
    FROM texts
    WHERE review_id IS NOT NULL
)
SELECT rating, bigram, count(*) FILTER (was_current) AS old_count, count(*) FILTER (is_current) AS new_count
FROM all_bigrams JOIN versions USING (origin, row_id)
GROUP BY rating, bigram
HAVING old_count <> new_count
