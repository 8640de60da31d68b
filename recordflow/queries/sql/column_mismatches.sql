-- uses: flagged_pairs
SELECT catalog_pos, imdb_id, title_wiki, title_kaggle
FROM flagged_pairs
WHERE coalesce(title_wiki <> title_kaggle, TRUE)
