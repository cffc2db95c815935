WITH usual AS (
    SELECT app_name, count(*) AS usual_rows, count(*) FILTER (rating = 1) AS usual_negative
    FROM stored
    WHERE rating BETWEEN 1 AND 5
    GROUP BY app_name
),
windows AS (
    SELECT app_name, time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(6 * step) AS window_start,
        count(*) AS n_rows, count(*) FILTER (rating = 1) AS n_negative
    FROM feed, range(4) AS steps(step)
    WHERE rating BETWEEN 1 AND 5 AND posted_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT windows.*, usual_negative / usual_rows AS usual_share
FROM windows JOIN usual USING (app_name)
WHERE n_negative >= 3 AND 2 * n_negative * usual_rows >= 3 * usual_negative * n_rows
