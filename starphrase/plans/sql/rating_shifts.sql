WITH dated AS (
    SELECT app_name, date_trunc('week', posted_at)::DATE AS week, rating
    FROM stored
    WHERE rating BETWEEN 1 AND 5 AND posted_at IS NOT NULL
),
splits AS (
    SELECT app_name, cut.week,
        count(*) FILTER (dated.week < cut.week) AS n_before,
        count(*) FILTER (dated.week >= cut.week) AS n_after,
        avg(rating) FILTER (dated.week < cut.week) AS mean_before,
        avg(rating) FILTER (dated.week >= cut.week) AS mean_after,
        var_pop(rating) AS variance
    FROM (SELECT DISTINCT app_name, week FROM dated) AS cut JOIN dated USING (app_name)
    GROUP BY app_name, cut.week
    HAVING n_before >= 10 AND n_after >= 10 AND min(rating) < max(rating)
)
SELECT * EXCLUDE (variance), (mean_after - mean_before) / sqrt(variance * (1 / n_before + 1 / n_after)) AS z
FROM splits
QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY round(abs(z), 9) DESC, week) = 1
