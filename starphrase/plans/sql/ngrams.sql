SELECT unique_id,
    array_to_string([array_to_string(tokens[i:i + 1], ' ') FOR i IN range(1, len(tokens))], '|') AS bigrams,
    array_to_string([array_to_string(tokens[i:i + 2], ' ') FOR i IN range(1, len(tokens) - 1)], '|') AS trigrams
FROM token_lists
