SELECT unique_id, content FROM reviews
