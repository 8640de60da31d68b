-- uses: rating_lines
SELECT user_id, movie_id, rating, epoch_s FROM rating_lines
