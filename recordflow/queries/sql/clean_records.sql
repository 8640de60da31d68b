-- uses: typed_pages
SELECT pos AS record_pos, * EXCLUDE (file_id, pos)
FROM typed_pages
WHERE file_id IS NULL
QUALIFY pos = min(pos) OVER (PARTITION BY imdb_id)
