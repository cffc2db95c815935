SELECT fields[1] AS review_id, fields[2] AS author_id, fields[3] AS content, fields[4] AS score,
    fields[5] AS thumbs_up, fields[6] AS app_version, fields[7] AS posted_at
FROM csv_files JOIN export_lines USING (file_path)
WHERE line_no > 1
