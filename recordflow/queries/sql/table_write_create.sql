-- uses: reconcile_movies
SELECT * FROM reconcile_movies
