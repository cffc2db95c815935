WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY bigram) AS n_rows
    FROM (SELECT DISTINCT unique_id, bigram FROM stored_bigrams WHERE rating = 1)
),
links AS MATERIALIZED (
    SELECT a.bigram, a.n_rows, b.bigram AS member, b.n_rows AS member_rows
    FROM held AS a JOIN held AS b USING (unique_id)
    WHERE a.bigram <> b.bigram
    GROUP BY a.bigram, a.n_rows, b.bigram, b.n_rows
    HAVING count(*) >= 3 AND 2000 * count(*) >= (SELECT count(*) FROM stored WHERE rating = 1)
        AND 10 * count(*) >= a.n_rows + b.n_rows - count(*)
),
reached AS (
    FROM links
    UNION
    SELECT reached.bigram, reached.n_rows, links.member, links.member_rows
    FROM reached JOIN links ON links.bigram = reached.member
)
SELECT bigram, n_rows, first(member ORDER BY member_rows DESC, member) AS cluster_label, count(*) AS cluster_size
FROM reached
GROUP BY bigram, n_rows
