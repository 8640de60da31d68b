-- uses: filter_by_keys, dedup_keep_first, filter_by_flag, flagged_pairs, reconcile_movies
SELECT 'records_raw' AS stage, count(*) AS row_count FROM film_records
UNION ALL SELECT 'records_filtered', count(*) FROM filter_by_keys
UNION ALL SELECT 'records_deduplicated', count(*) FROM dedup_keep_first
UNION ALL SELECT 'catalog_raw', count(*) FROM film_catalog
UNION ALL SELECT 'catalog_not_adult', count(*) FROM filter_by_flag
UNION ALL SELECT 'catalog_typed', count(*) FROM clean_catalog
UNION ALL SELECT 'joined', count(*) FROM flagged_pairs
UNION ALL SELECT 'reconciled', count(*) FROM reconcile_movies
UNION ALL SELECT 'ratings_raw', count(*) FROM film_ratings
