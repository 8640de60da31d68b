-- uses: movie_tables, star_counts
-- The movies tables with the counts of the ratings from the same inputs.
SELECT m.*, coalesce(COLUMNS('^rating_.*'), 0)
FROM movie_tables AS m LEFT JOIN star_counts AS s ON s.inputs = m.inputs AND movie_id = kaggle_id
