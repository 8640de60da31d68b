-- uses: valid_ratings
WITH audiences AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM valid_ratings)
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, a.size * b.size AS sizes, count(*) AS shared
    FROM audiences AS a JOIN audiences AS b USING (user_id)
    WHERE a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING shared >= 3
)
SELECT movie_id,
    row_number() OVER (
        PARTITION BY movie_id ORDER BY shared * shared / sizes DESC, other_id)::INT AS place,
    other_id, shared, shared / sqrt(sizes) AS similarity
FROM pairs
QUALIFY place <= 10
