SELECT DISTINCT priority, pattern FROM watched SEMI JOIN reviews USING (app_name) ORDER BY priority LIMIT 4
