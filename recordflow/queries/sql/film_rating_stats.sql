-- uses: valid_ratings
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating,
    stddev_samp(rating) AS std_rating, median(rating) AS median_rating
FROM valid_ratings
GROUP BY movie_id
