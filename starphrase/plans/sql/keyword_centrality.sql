WITH RECURSIVE pairs AS (
    SELECT rating, split_part(bigram, ' ', 1) AS a, split_part(bigram, ' ', 2) AS b, count
    FROM rating_counts
    WHERE rating IN (1, 5) AND a <> b
),
links AS MATERIALIZED (
    SELECT rating, a, b, sum(count) / sum(sum(count)) OVER (PARTITION BY rating, a) AS share
    FROM (FROM pairs UNION ALL SELECT rating, b, a, count FROM pairs)
    GROUP BY rating, a, b
),
steps AS (
    SELECT 0 AS step, rating, b AS token, count(*) AS n_neighbours, 1::DOUBLE AS centrality
        FROM links GROUP BY rating, b
    UNION ALL
    SELECT step + 1, links.rating, b, count(*), 0.15 + 0.85 * sum(centrality * share)
    FROM steps JOIN links ON links.rating = steps.rating AND a = token
    WHERE step < 20
    GROUP BY step, links.rating, b
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 20
