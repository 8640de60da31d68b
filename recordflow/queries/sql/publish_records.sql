-- uses: dedup_keep_first, record_fields, prune_sparse_columns, fold_keys
SELECT record_pos, imdb_id, 'field' AS kind, field, items
FROM dedup_keep_first JOIN record_fields USING (record_pos) JOIN prune_sparse_columns USING (field)
WHERE kept AND items IS NOT NULL AND field NOT IN (
    'imdb_id', 'alt_titles', 'url', 'title', 'imdb_link', 'Box office', 'Budget', 'Release date',
    'Running time', 'Language', 'Country', 'Production company(s)', 'Distributor', 'Producer(s)',
    'Director', 'Starring', 'Cinematography', 'Editor(s)', 'Writer(s)', 'Composer(s)', 'Based on')
UNION ALL
SELECT record_pos, imdb_id, 'alt_title', field, items
FROM dedup_keep_first JOIN fold_keys USING (record_pos)
