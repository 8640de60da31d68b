SELECT * EXCLUDE (adult) FROM film_catalog WHERE adult = 'False'
