FROM app_counts WHERE rank <= 10
