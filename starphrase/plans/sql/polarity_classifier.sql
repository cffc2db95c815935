WITH training AS (FROM token_lists WHERE rating IN (1, 5) AND review_id % 5 <> 0 AND len(tokens) > 0),
priors AS (SELECT count(*) FILTER (rating = 1) AS rows_a, count(*) FILTER (rating = 5) AS rows_b FROM training),
weights AS (
    SELECT token, ln((a + 1) / sum(a + 1) OVER ()) - ln((b + 1) / sum(b + 1) OVER ()) AS weight
    FROM (
        SELECT token, count(*) FILTER (rating = 1) AS a, count(*) FILTER (rating = 5) AS b
        FROM (SELECT rating, unnest(tokens) AS token FROM training)
        GROUP BY token
    )
)
SELECT unique_id, rating, rows_a / (rows_a + rows_b * exp(least(-coalesce(sum(weight), 0), 700))) AS p_negative,
    if(p_negative >= 0.5, 1, 5) AS predicted_rating
FROM stored_tokens LEFT JOIN weights USING (token), priors
WHERE rating IN (1, 5) AND review_id % 5 = 0
GROUP BY unique_id, rating, rows_a, rows_b
