WITH negators AS (
    SELECT unique_id, place
    FROM all_words
    WHERE origin = 'stored'
    QUALIFY word IN ('no', 'not', 'nor', 'never', 'cannot')
        OR (word = 't' AND ends_with(lag(word) OVER (PARTITION BY unique_id ORDER BY place), 'n'))
),
uses AS (
    SELECT rating, bigram, EXISTS (
        FROM negators AS n
        WHERE n.unique_id = b.unique_id AND n.place <> b.place AND n.place BETWEEN b.place - 2 AND b.next_place - 1
    ) AS is_negated
    FROM stored_bigrams AS b
)
SELECT rating, bigram, count(*) AS count, count(*) FILTER (is_negated) AS n_negated,
    n_negated / count(*) AS negated_share
FROM uses
GROUP BY rating, bigram
HAVING n_negated >= 2
