WITH folded AS (
    SELECT *, (review_id % 5 + 5) % 5 AS own_fold FROM token_lists WHERE rating IN (1, 5) AND review_id IS NOT NULL
),
training AS (FROM folded JOIN range(5) AS folds(fold) ON fold <> own_fold),
priors AS (SELECT fold, count(*) FILTER (rating = 1) AS rows_a, count(*) FILTER (rating = 5) AS rows_b
    FROM training GROUP BY fold),
weights AS (
    SELECT fold, token, ln((a + 1) / sum(a + 1) OVER model) - ln((b + 1) / sum(b + 1) OVER model) AS weight
    FROM (
        SELECT fold, token, count(*) FILTER (rating = 1) AS a, count(*) FILTER (rating = 5) AS b
        FROM (SELECT fold, rating, unnest(tokens) AS token FROM training)
        GROUP BY fold, token
    )
    WINDOW model AS (PARTITION BY fold)
),
scored AS (
    SELECT unique_id, app_name, rating, rows_a / (rows_a + rows_b * exp(least(-sum(weight), 700))) AS p_negative
    FROM (SELECT unique_id, app_name, rating, own_fold AS fold, unnest(tokens) AS token FROM folded)
    JOIN weights USING (fold, token) JOIN priors USING (fold)
    GROUP BY unique_id, app_name, rating, rows_a, rows_b
)
SELECT unique_id, app_name, rating, if(rating = 1, 1 - p_negative, p_negative) AS p_opposite
FROM scored
WHERE p_opposite >= 0.99
