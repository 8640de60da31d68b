-- uses: catalog_cells
-- Per typed column of the non-adult rows, whether a strict cast passes and what stops it.
SELECT column_name, count(pos) FILTER (refused) = 0 AS passed,
    count(pos) FILTER (refused) AS refused_values, min(raw_value) FILTER (refused) AS stopped_by
FROM (SELECT unnest(['budget', 'id', 'popularity', 'release_date', 'revenue', 'runtime',
    'vote_average', 'vote_count']) AS column_name)
LEFT JOIN (
    SELECT * FROM catalog_cells JOIN film_catalog ON catalog_pos = pos
    WHERE file_id IS NULL AND adult = 'False'
) USING (column_name)
GROUP BY column_name
