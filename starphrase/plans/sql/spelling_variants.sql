WITH usage AS (SELECT token, count(*) AS n FROM stored_tokens WHERE length(token) >= 5 GROUP BY token)
SELECT rare.token AS variant, common.token AS canonical, rare.n AS variant_count, common.n AS canonical_count
FROM usage AS rare JOIN usage AS common ON common.n >= 20 * rare.n
WHERE levenshtein(rare.token, common.token) = 1
QUALIFY row_number() OVER (PARTITION BY rare.token ORDER BY common.n DESC, common.token) = 1
