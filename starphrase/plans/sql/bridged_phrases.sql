WITH gaps AS (
    SELECT unique_id, generate_subscripts(tails, 1) AS place, regexp_matches(unnest(tails), '[.!?\n]') AS is_break
    FROM (SELECT unique_id, regexp_extract_all(lower(replace(content, 'İ', 'i ')), '[a-z]+[^a-z]*') AS tails
        FROM stored)
),
uses AS (
    SELECT rating, bigram, next_place - place AS distance, EXISTS (
        FROM gaps AS g WHERE g.unique_id = b.unique_id AND is_break AND g.place BETWEEN b.place AND b.next_place - 1
    ) AS spans_sentences
    FROM stored_bigrams AS b
)
SELECT rating, bigram, count(*) AS count,
    count(*) FILTER (NOT spans_sentences AND distance = 1) AS n_direct,
    count(*) FILTER (NOT spans_sentences AND distance > 1) AS n_across_stop_words,
    count(*) FILTER (spans_sentences) AS n_across_sentences
FROM uses
GROUP BY rating, bigram
HAVING count(*) >= 5
