-- uses: flagged_pairs
SELECT catalog_pos, column_name, imdb_id
FROM (SELECT catalog_pos, imdb_id, COLUMNS('^(title|release_date)_.*')::VARCHAR FROM flagged_pairs)
UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (title_wiki, title_kaggle, release_date_wiki, release_date_kaggle))
WHERE text IS NULL OR text = ''
