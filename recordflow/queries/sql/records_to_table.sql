-- uses: page_entries
SELECT pos AS record_pos, field, items FROM page_entries WHERE file_id IS NULL AND kind <> 'null'
