SELECT unique_id, count(*) AS n_bigrams FROM stored_bigrams GROUP BY unique_id
