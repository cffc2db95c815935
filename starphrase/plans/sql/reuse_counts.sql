SELECT count(*) AS n_groups, coalesce(sum(count), 0)::BIGINT AS n_occurrences, 'all' AS part FROM rating_counts
UNION ALL
SELECT count(*), coalesce(sum(count), 0)::BIGINT, 'report' FROM global_report
