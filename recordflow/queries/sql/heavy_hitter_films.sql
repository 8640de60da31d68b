SELECT movie_id, count(*) AS ratings_estimate
FROM film_ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
HAVING 1000 * count(*) >= (SELECT count(movie_id) FROM film_ratings)
