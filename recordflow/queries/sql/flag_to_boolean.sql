SELECT catalog_pos, coalesce(video = 'True', FALSE) AS video FROM film_catalog
