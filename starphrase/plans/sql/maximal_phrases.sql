WITH RECURSIVE places AS MATERIALIZED (
    SELECT rating, review_id, unique_id, token, n_all,
        row_number() OVER (PARTITION BY unique_id ORDER BY place) AS place
    FROM stored_tokens JOIN (SELECT rating, count(DISTINCT review_id) AS n_all FROM stored GROUP BY ALL) USING (rating)
    WHERE rating IN (1, 5) AND review_id IS NOT NULL
),
grown AS (
    SELECT rating, unique_id, place, token AS phrase, 1 AS n_tokens, 0::BIGINT AS n_reviews FROM places
    UNION ALL
    SELECT p.rating, p.unique_id, p.place, phrase || ' ' || token, n_tokens + 1,
        count(DISTINCT review_id) OVER (PARTITION BY p.rating, phrase, token) AS n
    FROM grown AS g JOIN places AS p ON p.unique_id = g.unique_id AND p.place = g.place + 1
    QUALIFY n >= 5 AND 2000 * n >= n_all
),
frequent AS (SELECT DISTINCT rating, phrase, n_tokens, n_reviews FROM grown WHERE n_tokens >= 2),
parts AS (
    SELECT rating, unnest([regexp_replace(phrase, '^[a-z]+ ', ''), regexp_replace(phrase, ' [a-z]+$', '')]) AS phrase
    FROM frequent
)
FROM frequent ANTI JOIN parts USING (rating, phrase)
