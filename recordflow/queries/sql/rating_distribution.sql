-- uses: rated_movie_tables
SELECT imdb_id, kaggle_id, title, COLUMNS('^rating_.*')
FROM rated_movie_tables
WHERE inputs = 'first'
