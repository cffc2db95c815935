WITH counts AS (
    SELECT app_name, rating, bigram, count(*) AS count
    FROM stored_bigrams
    WHERE rating IN (1, 5) AND app_name IS NOT NULL
    GROUP BY ALL
),
lifted AS (
    SELECT *, count * sum(count) OVER (PARTITION BY rating)
        / (sum(count) OVER (PARTITION BY app_name, rating) * sum(count) OVER (PARTITION BY rating, bigram)) AS lift
    FROM counts
)
SELECT app_name, rating,
    row_number() OVER (PARTITION BY app_name, rating ORDER BY round(count * ln(lift), 6) DESC, bigram)::INTEGER AS rank,
    bigram, count, lift, count * ln(lift) AS weight
FROM lifted
WHERE count >= 2 AND lift > 1
QUALIFY rank <= 10
