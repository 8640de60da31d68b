-- uses: valid_ratings
SELECT movie_id AS kaggle_id, count(*) AS ratings, sum(rating) AS stars
FROM valid_ratings
GROUP BY movie_id
