-- uses: catalog_cells
SELECT catalog_pos, column_name, raw_value, coalesce(adult = 'False', FALSE) AS blocking
FROM catalog_cells JOIN film_catalog ON catalog_pos = pos
WHERE file_id IS NULL AND refused
