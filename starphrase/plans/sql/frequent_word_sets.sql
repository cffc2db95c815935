WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT unique_id, rating, token, (SELECT count(*) FROM stored WHERE rating = 1) AS n_all
    FROM stored_tokens
    WHERE rating BETWEEN 1 AND 5
),
grown AS (
    SELECT DISTINCT unique_id, '' AS word_set, '' AS latest, 0 AS n_tokens, 0::BIGINT AS n_negative,
        0::BIGINT AS n_rated
    FROM held
    UNION ALL
    SELECT unique_id, ltrim(word_set || ' ' || token), token, n_tokens + 1,
        count(*) FILTER (rating = 1) OVER same_set AS n, count(*) OVER same_set
    FROM grown JOIN held USING (unique_id)
    WHERE token > latest AND n_tokens < 4
    WINDOW same_set AS (PARTITION BY word_set, token)
    QUALIFY n >= 5 AND 100 * n >= n_all
)
SELECT DISTINCT word_set, n_tokens, n_negative, n_rated, n_negative / n_rated AS confidence
FROM grown
WHERE n_tokens >= 2
