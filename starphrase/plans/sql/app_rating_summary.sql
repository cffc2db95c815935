SELECT app_name, count(*) AS n_rows, count(*) FILTER (rating = 1) AS n1, count(*) FILTER (rating = 2) AS n2,
    count(*) FILTER (rating = 3) AS n3, count(*) FILTER (rating = 4) AS n4, count(*) FILTER (rating = 5) AS n5,
    n_rows - (n1 + n2 + n3 + n4 + n5) AS n_other,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
    n1 / nullif(n1 + n2 + n3 + n4 + n5, 0) AS negative_share
FROM stored
GROUP BY app_name
