SELECT app_name, content, score FROM reviews
