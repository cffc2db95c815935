SELECT priority, pattern, min(app_name) AS app_name, arg_min(display_name, app_name) AS display_name
FROM watched SEMI JOIN reviews USING (app_name)
GROUP BY priority, pattern
