SELECT score, rating,
    CASE
        WHEN score IS NULL THEN 'missing'
        WHEN rating IS NULL THEN 'unparsable'
        WHEN rating BETWEEN 1 AND 5 THEN 'ok'
        ELSE 'out_of_range'
    END AS status,
    count(*) AS n_rows, count(content) AS n_with_text
FROM stored
GROUP BY score, rating
