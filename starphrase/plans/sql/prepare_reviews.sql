WITH factor AS (SELECT 20000000 // nullif(count(*), 0) + 1 AS copies FROM export_records)
SELECT app_name, copies * count(*) AS n_rows, copies * count(*) AS n_ids, copies * count(fields[3]) AS n_texts,
    copies * coalesce(sum(length(fields[3])), 0)::BIGINT AS n_chars
FROM export_records, factor
GROUP BY app_name, copies
