-- uses: flagged_pairs
SELECT catalog_pos, record_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki,
    release_date_kaggle
FROM flagged_pairs
WHERE mislinked
