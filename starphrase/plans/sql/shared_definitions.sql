-- Definitions that precede every statement in this folder.
WITH
-- Stored reviews and distinct deliveries, with their ratings and words.
texts AS (
    SELECT *,
        try_cast(regexp_extract(score, '^[\s\v]*([+-]?[0-9]+)(\.[0-9]*)?[\s\v]*$', 1) AS INTEGER) AS rating,
        regexp_extract_all(lower(replace(coalesce(content, ''), 'İ', 'i ')), '[a-z]+') AS words
    FROM (
        SELECT 'stored' AS origin, unique_id AS row_id, * FROM reviews
        UNION ALL BY NAME
        SELECT DISTINCT 'feed' AS origin, delivery_id AS row_id, * FROM review_feed
    )
),
stored AS (FROM texts WHERE origin = 'stored'),
feed AS (FROM texts WHERE origin = 'feed'),

-- One row per word, per token and per bigram, under the stop words of reports across apps.
all_words AS (
    SELECT * EXCLUDE (content, words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
all_tokens AS (SELECT *, word AS token FROM all_words WHERE word NOT IN (SELECT lower(word) FROM stop_words)),
all_pairs AS (
    SELECT *, word || ' ' || lead(word) OVER in_text AS bigram, lead(place) OVER in_text AS next_place
    FROM all_tokens
    WINDOW in_text AS (PARTITION BY origin, row_id ORDER BY place)
    QUALIFY bigram IS NOT NULL
),
all_bigrams AS (FROM all_pairs WHERE length(bigram) > 3),
stored_tokens AS (FROM all_tokens WHERE origin = 'stored'),
stored_bigrams AS (FROM all_bigrams WHERE origin = 'stored'),
feed_bigrams AS (FROM all_bigrams WHERE origin = 'feed'),
token_lists AS (
    SELECT stored.*, coalesce(tokens, []) AS tokens
    FROM stored
    LEFT JOIN (SELECT unique_id, list(token ORDER BY place) AS tokens FROM stored_tokens GROUP BY ALL) USING (unique_id)
),

-- Bigrams under the stop words of per-app reports.
app_bigrams AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY origin, row_id ORDER BY place) AS bigram
    FROM all_words
    WHERE app_name IS NOT NULL
        AND word NOT IN (SELECT lower(word) FROM stop_words WHERE list_name <> 'global_only')
    QUALIFY length(bigram) > 3
),

-- Count tables and reports.
rating_counts AS (SELECT rating, bigram, count(*) AS count FROM stored_bigrams GROUP BY ALL),
global_report AS (
    SELECT *, row_number() OVER (ORDER BY count DESC, rating NULLS FIRST, bigram)::INTEGER AS report_rank
    FROM rating_counts
    QUALIFY report_rank <= 1000
),
polarity_leaders AS (
    SELECT rating, bigram, count,
        row_number() OVER (PARTITION BY rating ORDER BY report_rank)::INTEGER AS rank,
        if(rating = 1, 'negative', 'positive') AS polarity,
        if(rating = 1, -count, count) AS signed_count
    FROM global_report
    WHERE rating IN (1, 5)
    QUALIFY rank <= 10
),
app_counts AS (
    SELECT app_name, rating,
        row_number() OVER (PARTITION BY app_name, rating ORDER BY count(*) DESC, bigram)::INTEGER AS rank,
        bigram, count(*) AS count
    FROM app_bigrams
    WHERE origin = 'stored'
    GROUP BY app_name, rating, bigram
),

-- Decoded app names. A piece is one valid UTF-8 sequence of escapes, one invalid escape or one character.
app_names AS (
    SELECT app_name, array_to_string(list_transform(
        regexp_extract_all(
            app_name,
            '(?is)%(C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]|%E[0-9A-F](%[89AB][0-9A-F]){2}'
                || '|%F[0-4](%[89AB][0-9A-F]){3}|%[0-9A-F]{2}|.'
        ),
        lambda piece: CASE
            WHEN length(piece) = 1 THEN piece
            WHEN regexp_full_match(piece, '(?i)%[89A-F].') THEN chr(65533)
            ELSE url_decode(piece)
        END
    ), '') AS display_name
    FROM (SELECT DISTINCT app_name FROM texts WHERE app_name IS NOT NULL)
),
watched AS (SELECT * FROM watchlist JOIN app_names ON contains(lower(display_name), lower(pattern))),

-- Issue terms as tokens, and the texts that mention them.
term_words AS (SELECT DISTINCT *, regexp_extract_all(lower(term), '[a-z]+') AS parts FROM issue_terms),
term_tokens AS (
    SELECT DISTINCT theme, token
    FROM (SELECT theme, unnest(parts) AS token FROM term_words)
    WHERE token NOT IN (SELECT lower(word) FROM stop_words)
),
term_mentions AS (
    SELECT texts.*, theme, kind
    FROM texts
    JOIN term_words ON len(parts) > 0
        AND contains(' ' || array_to_string(words, ' ') || ' ', ' ' || array_to_string(parts, ' ') || ' ')
),

-- Export files as numbered records of unquoted fields; line 1 is the header.
export_lines AS (
    SELECT file_path, line_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM (
        SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines FROM review_files)
    )
),
csv_files AS (
    SELECT file_path,
        replace(replace(replace(split_part(file_path, '/', -1), '.csv', ''), '%', '%25'), ' ', '%20') AS app_name
    FROM review_files
    WHERE ends_with(file_path, '.csv')
),
accepted_files AS (
    SELECT file_path, app_name, fields AS header
    FROM csv_files JOIN export_lines USING (file_path)
    WHERE line_no = 1
        AND fields = ['review_id', 'author_id', 'content', 'score', 'thumbs_up', 'app_version', 'posted_at']
),
export_records AS (FROM accepted_files JOIN export_lines USING (file_path) WHERE line_no > 1)
