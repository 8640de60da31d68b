WITH listed AS (
    SELECT 'film_catalog' AS table_name, column_name, lower(column_type) AS stored,
        (SELECT count(*) FROM film_catalog) AS total
    FROM (DESCRIBE film_catalog)
    UNION ALL
    SELECT 'film_ratings', column_name, lower(column_type), (SELECT count(*) FROM film_ratings)
    FROM (DESCRIBE film_ratings)
),
counts AS (
    FROM (SELECT count(COLUMNS(*)) FROM film_catalog), (
        SELECT count(COLUMNS(* EXCLUDE (rating))), count(*) FILTER (NOT isnan(rating)) AS rating
        FROM film_ratings)
)
SELECT table_name, column_name, replace(stored, 'varchar', 'string') AS data_type, non_null,
    total - non_null AS null_count
FROM (FROM counts UNPIVOT (non_null FOR column_name IN (COLUMNS(*))))
JOIN listed USING (column_name)
