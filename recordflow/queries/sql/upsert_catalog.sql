-- uses: newest_catalog, clean_catalog
SELECT id, imdb_id, title, release_date, budget, revenue, runtime, popularity, vote_average,
    vote_count, file_id,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM clean_catalog) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM newest_catalog
