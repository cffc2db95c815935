SELECT delivery_id, theme, review_id, display_name, min(priority) AS priority
FROM term_mentions JOIN watched USING (app_name)
WHERE origin = 'feed' AND rating = 1
GROUP BY ALL
