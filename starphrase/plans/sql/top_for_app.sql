FROM app_counts WHERE rating = 1 AND rank <= 5
