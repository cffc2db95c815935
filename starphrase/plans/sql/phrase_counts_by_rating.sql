FROM rating_counts
