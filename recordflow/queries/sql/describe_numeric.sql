-- uses: clean_catalog
WITH numbers AS (
    SELECT rating FROM film_ratings WHERE isfinite(rating)
    UNION ALL BY NAME
    SELECT COLUMNS('^(budget|revenue|runtime|popularity|vote_average|vote_count)$')::DOUBLE
    FROM clean_catalog
    UNION ALL BY NAME
    SELECT NULL AS rating
)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
