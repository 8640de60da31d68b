-- uses: clean_records, clean_catalog
SELECT 'record' AS side, record_pos AS pos, imdb_id, title
FROM clean_records ANTI JOIN clean_catalog USING (imdb_id)
UNION ALL
SELECT 'catalog', catalog_pos, imdb_id, title
FROM clean_catalog ANTI JOIN clean_records USING (imdb_id)
