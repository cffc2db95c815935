SELECT * EXCLUDE (rank) FROM app_counts
