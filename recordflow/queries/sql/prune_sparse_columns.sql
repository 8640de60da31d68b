-- uses: dedup_keep_first, record_fields, alt_title_keys
WITH cells AS (
    SELECT record_pos,
        if(t.field IS NULL, e.field, 'alt_titles') AS field,
        t.field IS NOT NULL OR kind <> 'null' AS filled
    FROM dedup_keep_first
    JOIN record_fields AS e USING (record_pos)
    LEFT JOIN alt_title_keys AS t ON t.field = e.field
    WHERE e.field <> 'imdb_id'
    UNION
    SELECT record_pos, 'imdb_id', imdb_id IS NOT NULL FROM dedup_keep_first
)
SELECT field, row_count - count(*) FILTER (filled) AS null_count, row_count,
    10 * null_count < 9 * row_count AS kept
FROM cells, (SELECT count(*) AS row_count FROM dedup_keep_first)
GROUP BY field, row_count
