SELECT DISTINCT app_name FROM reviews WHERE app_name IS NOT NULL
