SELECT app_name, count(*) AS n_rows, count(*) AS n_ids FROM review_feed GROUP BY app_name
