SELECT app_name, posted_at::DATE AS day, count(*) AS n_rows, count(*) FILTER (rating = 1) AS n_negative,
    count(*) FILTER (rating = 5) AS n_positive, count(*) FILTER (fetched_at > posted_at + INTERVAL 24 HOUR) AS n_late,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM feed
WHERE app_name IS NOT NULL AND posted_at IS NOT NULL
GROUP BY 1, 2
