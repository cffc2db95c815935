SELECT app_name,
    count(*) AS n_rows,
    count(content) AS n_with_text,
    count(*) FILTER (length(array_to_string(words, ' ')) >= 2) AS n_clean,
    count(n) AS n_with_bigram,
    coalesce(sum(n), 0)::BIGINT AS n_occurrences,
    count(*) FILTER (regexp_matches(content, '[^\x00-\x7F]')) AS n_non_ascii
FROM stored LEFT JOIN (SELECT unique_id, count(*) AS n FROM stored_bigrams GROUP BY ALL) USING (unique_id)
GROUP BY app_name
