SELECT rating, bigram, count FROM global_report WHERE rating = 1
