SELECT review_id, last(app_name ORDER BY posted_at, delivery_id) AS app_name,
    first(rating ORDER BY posted_at, delivery_id) AS first_rating,
    last(rating ORDER BY posted_at, delivery_id) AS last_rating,
    count(DISTINCT posted_at) AS n_versions, max(posted_at) AS last_posted_at
FROM feed
WHERE rating BETWEEN 1 AND 5 AND posted_at IS NOT NULL
GROUP BY review_id
HAVING first_rating <> last_rating
