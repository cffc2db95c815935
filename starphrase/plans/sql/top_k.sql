SELECT rating, bigram, count FROM global_report
