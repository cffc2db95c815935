SELECT file_path, app_name,
    try_cast(regexp_extract(fields[1], '^[0-9]+$') AS BIGINT) AS review_id,
    try_cast(regexp_extract(fields[2], '^[0-9]+$') AS BIGINT) AS author_id,
    fields[3] AS content,
    fields[4] AS score,
    try_cast(regexp_extract(fields[5], '^[0-9]+$') AS INTEGER) AS thumbs_up,
    fields[6] AS app_version,
    try_strptime(regexp_extract(fields[7], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS posted_at
FROM export_records
