-- uses: dedup_keep_first
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY record_pos)::INT AS place,
    record_pos, record_json
FROM (
    SELECT 'raw' AS stage, record_pos FROM film_records
    UNION ALL
    SELECT 'deduplicated', record_pos FROM dedup_keep_first
) JOIN film_records USING (record_pos)
QUALIFY place <= 5
