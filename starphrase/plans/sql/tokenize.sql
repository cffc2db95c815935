SELECT unique_id, array_to_string(words, '|') AS words FROM stored
