-- uses: dedup_keep_first, flagged_pairs
SELECT record_pos,
    CASE
        WHEN has_director IS NOT TRUE THEN 'no_director'
        WHEN NOT has_link THEN 'no_link'
        WHEN is_series THEN 'series'
        WHEN imdb_id IS NULL THEN 'no_id'
        WHEN record_pos NOT IN (SELECT record_pos FROM dedup_keep_first) THEN 'duplicate'
        WHEN published IS NULL THEN 'no_catalog_row'
        WHEN published = 0 THEN 'date_conflict'
        ELSE 'published'
    END AS fate,
    coalesce(published, 0) AS movie_rows
FROM record_facts LEFT JOIN (
    SELECT record_pos, count(*) FILTER (NOT mislinked) AS published FROM flagged_pairs GROUP BY ALL
) USING (record_pos)
