SELECT unique_id, app_name, content AS review_text, rating FROM stored WHERE content IS NOT NULL
    AND app_name IS NOT NULL
