SELECT category, rating,
    row_number() OVER (PARTITION BY category, rating ORDER BY count(*) DESC, bigram)::INTEGER AS rank,
    bigram, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY category, rating) AS share
FROM stored_bigrams LEFT JOIN app_names USING (app_name) LEFT JOIN apps ON title = display_name
WHERE rating IN (1, 5)
GROUP BY category, rating, bigram
QUALIFY rank <= 10
