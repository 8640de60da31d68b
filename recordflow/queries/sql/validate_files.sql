-- uses: delivered_objects, delivered_catalog, rating_lines
WITH files AS (
    SELECT 'records' AS feed, *,
        regexp_full_match(file_text, '[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*')
            OR file_id IN (SELECT file_id FROM delivered_objects) AS good
    FROM record_files
    UNION ALL
    SELECT 'catalog', *, string_split_regex(file_text, '\r?\n')[1] = (
        SELECT string_agg(column_name, ',' ORDER BY column_name)
        FROM (DESCRIBE film_catalog)
        WHERE column_name <> 'catalog_pos')
    FROM catalog_files
    UNION ALL
    SELECT 'ratings', *,
        string_split_regex(file_text, '\r?\n')[1] = 'userId,movieId,rating,timestamp'
    FROM rating_files
),
counts AS (
    SELECT 'records' AS feed, file_id, count(*) AS row_count FROM delivered_objects GROUP BY ALL
    UNION ALL SELECT 'catalog', file_id, count(*) FROM delivered_catalog GROUP BY ALL
    UNION ALL SELECT 'ratings', file_id, count(*) FROM rating_lines GROUP BY ALL
)
SELECT feed, file_id,
    CASE WHEN file_text IS NULL THEN 'missing' WHEN file_text = '' THEN 'empty'
        WHEN good THEN 'ok' ELSE 'wrong_format' END AS status,
    coalesce(row_count, 0) AS row_count,
    CASE WHEN file_text IS NOT NULL
        THEN nullif(min(file_id) OVER (PARTITION BY feed, file_name, file_text), file_id)
    END AS copy_of
FROM files LEFT JOIN counts USING (feed, file_id)
