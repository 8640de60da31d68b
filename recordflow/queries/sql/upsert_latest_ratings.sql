-- uses: table_write_append
SELECT DISTINCT ON (user_id, movie_id) *
FROM table_write_append
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(rating)
ORDER BY epoch_s DESC, rating DESC
