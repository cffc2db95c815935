SELECT app_name, 3 * count(*) AS n_rows, 3 * count(content) AS n_texts FROM reviews GROUP BY app_name
