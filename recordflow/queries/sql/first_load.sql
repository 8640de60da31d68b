-- uses: reconcile_movies
SELECT *,
    if(table_name = 'movies',
        (SELECT count(*) FROM reconcile_movies), (SELECT count(*) FROM film_ratings)) AS row_count
FROM (
    VALUES (1, 'movies', 'created'), (1, 'ratings', 'appended'), (2, 'movies', 'refused'),
        (2, 'ratings', 'skipped')
) AS attempts (attempt, table_name, outcome)
