-- uses: clean_catalog
SELECT catalog_pos, id, imdb_id, title, release_date FROM clean_catalog
