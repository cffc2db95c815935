SELECT unique_id, bigram FROM all_pairs WHERE origin = 'stored'
