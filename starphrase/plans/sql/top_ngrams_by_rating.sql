WITH phrases AS (
    SELECT rating, n::INTEGER AS n,
        unnest([array_to_string(tokens[start:start + n - 1], ' ') FOR start IN range(1, len(tokens) - n + 2)]) AS phrase
    FROM token_lists, range(1, 5) AS lengths(n)
    WHERE rating BETWEEN 1 AND 5
)
SELECT rating, n, row_number() OVER (PARTITION BY rating, n ORDER BY count(*) DESC, phrase)::INTEGER AS rank,
    phrase, count(*) AS count
FROM phrases
WHERE n <> 2 OR length(phrase) > 3
GROUP BY rating, n, phrase
QUALIFY rank <= 50
