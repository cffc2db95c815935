SELECT *, CASE greatest(n1, n2, n3, n4, n5) WHEN n1 THEN 1 WHEN n2 THEN 2 WHEN n3 THEN 3 WHEN n4 THEN 4 ELSE 5 END
    AS top_rating
FROM (
    SELECT bigram, count(*) FILTER (rating = 1) AS n1, count(*) FILTER (rating = 2) AS n2,
        count(*) FILTER (rating = 3) AS n3, count(*) FILTER (rating = 4) AS n4, count(*) FILTER (rating = 5) AS n5,
        count(*) AS count, avg(rating) AS mean_rating
    FROM stored_bigrams
    WHERE rating BETWEEN 1 AND 5
    GROUP BY bigram
)
WHERE count >= 10
