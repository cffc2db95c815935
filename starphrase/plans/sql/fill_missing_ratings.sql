WITH training AS (FROM stored_tokens WHERE rating BETWEEN 1 AND 5),
vocabulary AS (SELECT token, count(*) OVER () AS size FROM (SELECT DISTINCT token FROM training)),
classes AS (
    SELECT rating AS class, count(*) AS n_rows, sum(len(tokens)) AS n_tokens
    FROM token_lists
    WHERE rating BETWEEN 1 AND 5
    GROUP BY ALL
),
scores AS (
    SELECT unique_id, class, ln(max(n_rows)) + sum(ln((coalesce(n, 0) + 1) / (n_tokens + size))) AS score
    FROM stored_tokens JOIN vocabulary USING (token) CROSS JOIN classes
    LEFT JOIN (SELECT rating AS class, token, count(*) AS n FROM training GROUP BY ALL) USING (class, token)
    WHERE coalesce(rating, 0) NOT BETWEEN 1 AND 5
    GROUP BY unique_id, class
)
SELECT unique_id, first(class ORDER BY round(score, 9) DESC, class) AS predicted_rating,
    1 / sum(exp(score - best)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY unique_id) AS best FROM scores)
GROUP BY unique_id
