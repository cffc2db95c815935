WITH tallies AS (
    SELECT file_path,
        count(line_no) AS n_records,
        count(line_no) FILTER (len(fields) <> 7) AS n_ragged,
        count(line_no) FILTER (fields[3] IS NULL) AS n_no_text,
        count(line_no) FILTER (NOT regexp_full_match(coalesce(fields[4], ''), '\s*\+?0*[1-5](\.[0-9]*)?\s*'))
            AS n_bad_score
    FROM accepted_files LEFT JOIN export_records USING (file_path)
    GROUP BY file_path
)
SELECT file_path,
    CASE
        WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv'
        WHEN file_path NOT IN (SELECT file_path FROM export_lines) THEN 'empty'
        WHEN n_records IS NULL THEN 'bad_header'
        WHEN n_records = 0 THEN 'no_records'
        WHEN n_ragged > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status,
    n_records, n_ragged, n_no_text, n_bad_score
FROM review_files LEFT JOIN tallies USING (file_path)
