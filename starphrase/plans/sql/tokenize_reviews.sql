SELECT unique_id, rating, array_to_string(words, ' ') AS clean_text, len(words)::INTEGER AS n_words,
    array_to_string(tokens, ' ') AS tokens, coalesce(bigrams, '') AS bigrams
FROM token_lists
LEFT JOIN (
    SELECT unique_id, string_agg(bigram, '|' ORDER BY place) AS bigrams FROM stored_bigrams GROUP BY ALL
) USING (unique_id)
WHERE length(clean_text) >= 2
