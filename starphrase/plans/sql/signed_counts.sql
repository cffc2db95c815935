FROM polarity_leaders
