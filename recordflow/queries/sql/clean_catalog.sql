-- uses: typed_catalog
SELECT pos AS catalog_pos, * EXCLUDE (file_id, pos) FROM typed_catalog WHERE file_id IS NULL
