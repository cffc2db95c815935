WITH documents AS (SELECT unique_id, count(*) AS len FROM stored_tokens GROUP BY ALL),
corpus AS (SELECT count(*)::DOUBLE AS n, avg(len) AS mean FROM documents),
postings AS (
    SELECT unique_id, token, count(*)::DOUBLE AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM stored_tokens
    GROUP BY unique_id, token
),
scores AS (
    SELECT theme, unique_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean))) AS relevance
    FROM postings JOIN term_tokens USING (token) JOIN documents USING (unique_id), corpus
    GROUP BY ALL
)
SELECT theme, row_number() OVER (PARTITION BY theme ORDER BY round(relevance, 6) DESC, unique_id)::INTEGER AS rank,
    unique_id, relevance
FROM scores
QUALIFY rank <= 20
