SELECT rating, bigram, count(*) FILTER (rank <= 10) AS n_top_apps, count(*) AS n_apps, sum(c.count)::BIGINT AS count,
    first(app_name ORDER BY c.count DESC, app_name) AS lead_app, max(c.count) / sum(c.count) AS lead_share
FROM app_counts AS c
WHERE rating IN (1, 5)
GROUP BY rating, bigram
HAVING n_top_apps >= 2
