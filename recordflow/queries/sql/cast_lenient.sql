-- uses: catalog_numbers
SELECT pos AS catalog_pos, * EXCLUDE (file_id, pos, refused)
FROM catalog_numbers
WHERE file_id IS NULL
