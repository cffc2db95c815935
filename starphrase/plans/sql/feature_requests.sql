WITH clauses AS (
    SELECT unique_id, app_name, rating, unnest(regexp_extract_all(
        lower(content),
        '\b(?:(?:please|pls|plz|should|can you|could you) add|bring back|wish (?:it had|there was|there were)'
            || '|would (?:like|love) to (?:have|see)) ([^.,;!?\n]*)',
        1
    )) AS clause
    FROM stored
    WHERE app_name IS NOT NULL
),
requests AS (
    SELECT DISTINCT unique_id, app_name, rating,
        array_to_string([part FOR part IN regexp_extract_all(clause, '[a-z]+') IF part NOT IN removed], ' ') AS request
    FROM clauses, (SELECT coalesce(list(lower(word)), []) AS removed FROM stop_words)
)
SELECT app_name, row_number() OVER (PARTITION BY app_name ORDER BY count(*) DESC, request)::INTEGER AS rank,
    request, count(*) AS n_rows, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM requests
WHERE request <> ''
GROUP BY app_name, request
QUALIFY rank <= 5
