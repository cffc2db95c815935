SELECT review_id,
    CASE
        WHEN bool_and(origin = 'feed') OVER review THEN 'inserted'
        WHEN bool_and(origin = 'stored') OVER review THEN 'unchanged'
        WHEN origin = 'feed' THEN 'updated'
        ELSE 'stale_ignored'
    END AS outcome,
    app_name, author_id, content, score, thumbs_up, app_version, posted_at
FROM texts
WHERE review_id IS NOT NULL
WINDOW review AS (PARTITION BY review_id)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY posted_at DESC NULLS LAST, origin, row_id DESC) = 1
