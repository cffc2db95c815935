WITH mentions AS (SELECT DISTINCT unique_id, app_name, theme, true AS is_mentioned FROM term_mentions)
SELECT app_name, theme, count(is_mentioned) AS n_rows, avg(rating) FILTER (is_mentioned) AS mean_with,
    avg(rating) FILTER (is_mentioned IS NULL) AS mean_without, mean_without - avg(rating) AS stars_lost
FROM stored
JOIN (SELECT DISTINCT app_name, theme FROM mentions) USING (app_name)
LEFT JOIN mentions USING (unique_id, app_name, theme)
WHERE rating BETWEEN 1 AND 5
GROUP BY app_name, theme
HAVING n_rows > 0
