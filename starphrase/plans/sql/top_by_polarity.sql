SELECT rating, bigram, count, rank FROM polarity_leaders
