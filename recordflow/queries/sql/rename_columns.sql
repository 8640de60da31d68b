-- uses: clean_catalog
SELECT catalog_pos, id AS kaggle_id, imdb_id, title AS catalog_title,
    release_date AS catalog_release_date
FROM clean_catalog
