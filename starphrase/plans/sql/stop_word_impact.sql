WITH entries AS (
    SELECT lower(word) AS word, string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS lists
        FROM stop_words GROUP BY 1
)
SELECT word, lists, count(unique_id) AS n_occurrences, count(DISTINCT unique_id) AS n_rows,
    count(DISTINCT unique_id) FILTER (rating = 1) AS n_negative,
    count(DISTINCT unique_id) FILTER (rating = 5) AS n_positive
FROM entries LEFT JOIN all_words USING (word)
GROUP BY word, lists
