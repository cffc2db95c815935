SELECT app_name, count(DISTINCT file_path) AS n_files, count(*) AS n_rows, count(fields[3]) AS n_texts,
    coalesce(sum(length(fields[3])), 0)::BIGINT AS n_chars
FROM export_records
GROUP BY app_name
