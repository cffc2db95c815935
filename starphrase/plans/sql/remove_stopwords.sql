SELECT unique_id, array_to_string(tokens, '|') AS tokens FROM token_lists
