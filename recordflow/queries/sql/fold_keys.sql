-- uses: page_entries, alt_title_keys
SELECT pos AS record_pos, field, items
FROM page_entries JOIN alt_title_keys USING (field)
WHERE file_id IS NULL
