SELECT unique_id, app_name, content AS review_text, rating FROM stored WHERE length(array_to_string(words, ' ')) > 1
