SELECT count(*) AS n_groups, coalesce(sum(count), 0)::BIGINT AS n_occurrences FROM rating_counts
