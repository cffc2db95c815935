SELECT app_name, kind, theme, count(DISTINCT unique_id) AS n_rows, n_rows / max(total) AS share
FROM term_mentions
JOIN (SELECT app_name, count(*) AS total FROM stored WHERE rating = 1 GROUP BY ALL) USING (app_name)
WHERE origin = 'stored' AND rating = 1
GROUP BY app_name, kind, ROLLUP (theme)
