WITH releases AS (
    SELECT app_name, app_version, count(*) AS n_rows, avg(rating) AS mean_rating,
        lag(app_version) OVER history AS prev_version, lag(avg(rating)) OVER history AS prev_mean_rating,
        lag(count(*)) OVER history AS prev_rows
    FROM stored
    WHERE rating BETWEEN 1 AND 5 AND app_name IS NOT NULL AND regexp_full_match(app_version, '\d{1,9}(\.\d{1,9}){2}')
    GROUP BY app_name, app_version
    WINDOW history AS (PARTITION BY app_name ORDER BY split(app_version, '.')::INTEGER[], app_version)
),
counts AS (SELECT app_name, app_version, bigram, count(*) AS n FROM stored_bigrams WHERE rating = 1 GROUP BY ALL),
gains AS (
    SELECT r.app_name, r.app_version, later.bigram, later.n * prev_rows - coalesce(earlier.n, 0) * n_rows AS gain
    FROM releases AS r
    JOIN counts AS later USING (app_name, app_version)
    LEFT JOIN counts AS earlier
        ON earlier.app_name = r.app_name AND earlier.app_version = prev_version AND earlier.bigram = later.bigram
),
rising AS (
    SELECT app_name, app_version, first(bigram ORDER BY gain DESC, bigram) AS rising_bigram
    FROM gains
    WHERE gain > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (prev_rows) FROM releases LEFT JOIN rising USING (app_name, app_version)
