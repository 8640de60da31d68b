-- uses: catalog_cells
SELECT pos AS catalog_pos, column_name, raw_value
FROM catalog_cells
WHERE file_id IS NULL AND column_name IN ('adult', 'video')
    AND coalesce(raw_value, '') NOT IN ('True', 'False')
