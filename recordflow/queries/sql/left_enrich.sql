-- uses: reconcile_movies, film_totals
SELECT imdb_id, kaggle_id, title, ratings, stars
FROM reconcile_movies LEFT JOIN film_totals USING (kaggle_id)
