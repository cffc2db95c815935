FROM reviews
