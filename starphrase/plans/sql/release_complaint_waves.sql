WITH dated AS (
    SELECT *, date_trunc('week', posted_at)::DATE AS week FROM stored WHERE rating = 1 AND app_name IS NOT NULL
),
weekly AS (
    SELECT dated.app_name, week, bigram, count(DISTINCT unique_id) AS n_rows
    FROM dated JOIN stored_bigrams USING (unique_id)
    WHERE week IS NOT NULL
    GROUP BY ALL
),
emerging AS (
    SELECT app_name, now.week, bigram, coalesce(sum(past.n_rows) FILTER (now.week - past.week BETWEEN 7 AND 28), 0) AS n_prior
    FROM weekly AS now JOIN weekly AS past USING (app_name, bigram)
    GROUP BY app_name, now.week, bigram, now.n_rows
    HAVING now.n_rows >= 3 AND now.n_rows > n_prior
),
calendar AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS later FROM dated),
calmed AS (
    SELECT emerging.app_name, emerging.week, emerging.bigram,
        min(later) FILTER (later > emerging.week AND 4 * coalesce(n_rows, 0) <= n_prior) AS calm_week
    FROM emerging
    JOIN calendar ON later >= emerging.week
    LEFT JOIN weekly ON (weekly.app_name, weekly.bigram, weekly.week) = (emerging.app_name, emerging.bigram, later)
    GROUP BY ALL
),
waves AS (
    SELECT app_name, calmed.week, bigram, calm_week, sum(n_rows)::BIGINT AS n_wave
    FROM calmed JOIN weekly USING (app_name, bigram)
    WHERE weekly.week >= calmed.week AND (calm_week IS NULL OR weekly.week < calm_week)
    GROUP BY ALL
)
SELECT waves.app_name, week, bigram, app_version, released_at, calm_week, n_wave
FROM waves LEFT JOIN app_releases ON app_releases.app_name = waves.app_name AND released_at < week + 7
QUALIFY row_number() OVER (PARTITION BY waves.app_name, week, bigram ORDER BY released_at DESC, app_version DESC) = 1
