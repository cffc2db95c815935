WITH cells AS (
    SELECT file_path, accepted_files.header[place] AS column_name, fields[place] AS value,
        regexp_extract(value, '^[+-]?[0-9]+$') AS whole,
        regexp_extract(value, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS moment
    FROM accepted_files LEFT JOIN export_records USING (file_path), range(1, 8) AS places(place)
)
SELECT file_path, column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(whole AS INTEGER)) THEN 'int'
        WHEN count(try_cast(whole AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]*)?')) THEN 'double'
        WHEN count(try_strptime(moment, '%Y-%m-%d %H:%M:%S')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS n_values
FROM cells
GROUP BY GROUPING SETS ((file_path, column_name), (column_name))
