WITH leaders AS (
    SELECT rating, bigram, row_number() OVER (PARTITION BY rating ORDER BY count DESC, bigram)::INTEGER AS rank
    FROM rating_counts
    WHERE rating IN (1, 5)
    QUALIFY rank <= 10
),
different AS (
    FROM leaders
    JOIN (SELECT DISTINCT rating, bigram, unique_id FROM stored_bigrams) USING (rating, bigram)
    JOIN reviews USING (unique_id)
    QUALIFY row_number() OVER (PARTITION BY rating, bigram, content ORDER BY thumbs_up DESC NULLS LAST, unique_id) = 1
)
SELECT rating, rank, bigram,
    row_number() OVER (PARTITION BY rating, bigram ORDER BY thumbs_up DESC NULLS LAST, unique_id)::INTEGER
        AS example_no,
    unique_id, app_name, thumbs_up, content
FROM different
QUALIFY example_no <= 3
