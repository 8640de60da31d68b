-- uses: valid_ratings
SELECT *, DATE '1970-01-01' + (epoch_s // 86400)::INT AS rating_day
FROM valid_ratings
WHERE epoch_s BETWEEN 1 AND 4102444799
