WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS n_rows
    FROM (SELECT DISTINCT unique_id, token FROM stored_tokens WHERE rating = 1)
),
leads AS MATERIALIZED (
    SELECT a.token AS source, b.token, b.n_rows
    FROM held AS a JOIN held AS b USING (unique_id)
    WHERE a.token <> b.token
    GROUP BY a.token, b.token, b.n_rows
    HAVING count(*) >= 3 AND 2 * count(*) >= b.n_rows
),
reached USING KEY (theme, token) AS (
    SELECT DISTINCT theme, token, 0 AS hops, n_rows FROM term_tokens JOIN held USING (token)
    UNION ALL
    SELECT DISTINCT theme, leads.token, hops + 1, leads.n_rows
    FROM reached JOIN leads ON source = reached.token
    WHERE NOT EXISTS (FROM recurring.reached AS seen WHERE seen.theme = reached.theme AND seen.token = leads.token)
)
FROM reached
