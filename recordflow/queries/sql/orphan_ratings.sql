-- uses: flagged_pairs, reconcile_movies
SELECT movie_id, count(*) AS ratings,
    CASE
        WHEN movie_id IN (SELECT id FROM flagged_pairs) THEN 'date_conflict'
        WHEN movie_id IN (SELECT id FROM clean_catalog) THEN 'no_record'
        WHEN movie_id IN (SELECT id FROM film_catalog) THEN 'removed_by_cleaning'
        ELSE 'not_in_catalog'
    END AS reason
FROM film_ratings ANTI JOIN reconcile_movies ON kaggle_id = movie_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
