-- uses: clean_catalog
SELECT * EXCLUDE (homepage, poster_path, status, video) FROM clean_catalog
