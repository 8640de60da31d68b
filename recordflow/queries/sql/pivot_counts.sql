-- uses: group_count
WITH cells AS (FROM group_count WHERE isfinite(rating))
SELECT movie_id, rating, ratings
FROM (SELECT DISTINCT movie_id FROM cells)
CROSS JOIN (SELECT DISTINCT rating FROM cells)
LEFT JOIN cells USING (movie_id, rating)
