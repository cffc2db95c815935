WITH weekly AS (
    SELECT app_name, date_trunc('week', posted_at)::DATE AS week, bigram, count(DISTINCT unique_id) AS n_rows
    FROM stored_bigrams
    WHERE rating = 1 AND app_name IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(n_rows), 0)::BIGINT
        FROM weekly AS earlier
        WHERE earlier.app_name = later.app_name AND earlier.bigram = later.bigram
            AND later.week - earlier.week BETWEEN 7 AND 28
    ) AS n_prior
    FROM weekly AS later
    WHERE n_rows >= 3
)
SELECT app_name, week,
    row_number() OVER (PARTITION BY app_name, week ORDER BY n_rows - n_prior DESC, bigram)::INTEGER AS rank,
    bigram, n_rows, n_prior
FROM compared
WHERE n_rows > n_prior
QUALIFY rank <= 5
