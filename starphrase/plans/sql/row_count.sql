SELECT count(*) AS n_rows, count(content) AS n_with_text FROM reviews
