WITH total AS (SELECT count(*) AS n FROM stored WHERE rating = 1),
held AS (
    SELECT *, count(*) OVER (PARTITION BY bigram) AS n_rows
    FROM (SELECT DISTINCT unique_id, bigram FROM stored_bigrams WHERE rating = 1)
)
SELECT a.bigram AS bigram_a, b.bigram AS bigram_b, count(*) AS n_both, a.n_rows AS n_a, b.n_rows AS n_b,
    count(*) * n / (a.n_rows * b.n_rows) AS lift
FROM held AS a JOIN held AS b USING (unique_id), total
WHERE a.bigram < b.bigram AND NOT list_has_any(split(a.bigram, ' '), split(b.bigram, ' '))
GROUP BY a.bigram, b.bigram, a.n_rows, b.n_rows, n
HAVING n_both >= 3 AND 1000 * n_both >= n
