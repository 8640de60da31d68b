-- uses: flagged_pairs, catalog_list_items, film_totals
SELECT genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY stars / ratings DESC, ratings DESC, kaggle_id)::INT AS place,
    kaggle_id, ratings, stars / ratings AS mean_rating
FROM (
    SELECT DISTINCT item AS genre, id AS kaggle_id
    FROM flagged_pairs JOIN catalog_list_items USING (catalog_pos)
    WHERE column_name = 'genres' AND NOT mislinked
) JOIN film_totals USING (kaggle_id)
WHERE ratings >= 20
QUALIFY place <= 10
