-- uses: rating_lines
SELECT * FROM film_ratings UNION ALL SELECT user_id, movie_id, rating, epoch_s FROM rating_lines
