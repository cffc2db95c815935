WITH title_words AS (
    SELECT title, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT title, regexp_extract_all(lower(title), '[a-z]+') AS words FROM apps)
),
brands AS (
    SELECT DISTINCT arg_min(word, place) AS brand
    FROM title_words
    WHERE word NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'english')
    GROUP BY title
),
placed AS (
    SELECT *, lag(word, 1, '') OVER (PARTITION BY row_id ORDER BY place) AS previous
    FROM all_words
    WHERE origin = 'stored' AND rating BETWEEN 1 AND 5
),
mentions AS (
    SELECT app_name, brand, unique_id, rating, bool_or(previous = 'to') AS goes, bool_or(previous = 'from') AS comes
    FROM placed JOIN brands ON word = brand JOIN app_names USING (app_name)
    WHERE NOT list_contains(regexp_extract_all(lower(display_name), '[a-z]+'), brand)
    GROUP BY ALL
)
SELECT app_name, brand, count(*) AS n_rows, avg(rating) AS mean_rating,
    count(*) FILTER (goes) AS n_to, count(*) FILTER (comes) AS n_from
FROM mentions
GROUP BY ALL
