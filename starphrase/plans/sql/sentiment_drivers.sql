SELECT row_number() OVER (ORDER BY rating, rank DESC)::INTEGER AS position, polarity, rank, bigram, count, signed_count
FROM polarity_leaders
