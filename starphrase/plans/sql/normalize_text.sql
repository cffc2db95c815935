SELECT unique_id, if(content IS NULL, NULL, array_to_string(words, ' ')) AS clean_text FROM stored
