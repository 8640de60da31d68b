SELECT * FROM film_ratings WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(rating)
