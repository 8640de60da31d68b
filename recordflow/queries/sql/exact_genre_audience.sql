-- uses: dated_ratings, catalog_list_items
-- The true figures that the estimate of genre audiences must come close to.
SELECT genre, coalesce(year(rating_day)::VARCHAR, 'all') AS period, count(*) AS ratings,
    count(DISTINCT user_id) AS raters
FROM dated_ratings JOIN (
    SELECT DISTINCT id AS movie_id, item AS genre
    FROM clean_catalog JOIN catalog_list_items USING (catalog_pos)
    WHERE column_name = 'genres'
) USING (movie_id)
GROUP BY genre, ROLLUP (year(rating_day))
