SELECT app_name, display_name, count(*) AS n_rows, title IS NOT NULL AS in_catalogue, category
FROM reviews JOIN app_names USING (app_name) LEFT JOIN apps ON title = display_name
GROUP BY ALL
