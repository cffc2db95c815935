WITH weights AS (
    SELECT token, ln((b + 1) * sum(a + 1) OVER () / ((a + 1) * sum(b + 1) OVER ())) AS weight
    FROM (
        SELECT token, count(*) FILTER (rating = 1) AS a, count(*) FILTER (rating = 5) AS b
        FROM stored_tokens
        WHERE rating IN (1, 5)
        GROUP BY token
    )
),
sentences AS (
    SELECT app_name, unique_id, generate_subscripts(pieces, 1) AS number, regexp_extract_all(unnest(pieces), '[a-z]+') AS parts
    FROM (SELECT *, regexp_split_to_array(lower(replace(content, 'İ', 'i ')), '[.!?\n]') AS pieces FROM stored)
    WHERE rating BETWEEN 2 AND 4 AND app_name IS NOT NULL
),
phrases AS (
    SELECT app_name,
        token || ' ' || lead(token) OVER (PARTITION BY unique_id, number ORDER BY place) AS bigram,
        round(sum(weight) OVER (PARTITION BY unique_id, number), 6) AS leaning
    FROM (SELECT *, unnest(parts) AS token, generate_subscripts(parts, 1) AS place FROM sentences)
    LEFT JOIN weights USING (token)
    WHERE token NOT IN (SELECT lower(word) FROM stop_words)
)
SELECT app_name, if(leaning > 0, 'pro', 'con') AS side,
    row_number() OVER (PARTITION BY app_name, side ORDER BY count(*) DESC, bigram)::INTEGER AS rank,
    bigram, count(*) AS count
FROM phrases
WHERE abs(leaning) >= 1 AND length(bigram) > 3
GROUP BY app_name, side, bigram
QUALIFY rank <= 10
