-- uses: movie_tables
SELECT * EXCLUDE (inputs) FROM movie_tables WHERE inputs = 'first'
