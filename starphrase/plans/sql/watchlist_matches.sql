WITH found AS (
    SELECT priority, app_name, display_name, count(*) AS n_rows FROM watched JOIN reviews USING (app_name) GROUP BY ALL
)
SELECT priority, pattern, app_name, display_name, coalesce(n_rows, 0) AS n_rows,
    coalesce(app_name = min(app_name) OVER (PARTITION BY priority), false) AS is_first
FROM watchlist LEFT JOIN found USING (priority)
