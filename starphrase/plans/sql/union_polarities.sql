SELECT *, row_number() OVER (ORDER BY rating, rank DESC)::INTEGER AS position FROM polarity_leaders
