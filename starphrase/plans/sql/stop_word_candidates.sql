WITH totals AS (SELECT count(*) FILTER (rating = 1) AS all_a, count(*) FILTER (rating = 5) AS all_b FROM stored),
usage AS (
    SELECT token, count(*) AS n_rows, count(*) FILTER (rating = 1) AS a, count(*) FILTER (rating = 5) AS b,
        count(*) FILTER (list_contains(
            regexp_extract_all(lower(regexp_replace(app_name, '%[0-9A-Fa-f]{2}', ' ', 'g')), '[a-z]+'), token
        )) AS n_own
    FROM (SELECT DISTINCT unique_id, app_name, rating, token FROM stored_tokens)
    GROUP BY token
)
SELECT token, 'filler' AS reason, n_rows
FROM usage, totals
WHERE 200 * (a + b) >= all_a + all_b AND a > 0 AND b > 0
    AND 2 * a * all_b <= 3 * b * all_a AND 2 * b * all_a <= 3 * a * all_b
UNION ALL
SELECT token, 'brand', n_rows FROM usage WHERE n_own >= 3 AND 3 * n_own >= n_rows
