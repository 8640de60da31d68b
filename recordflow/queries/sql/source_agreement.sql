-- uses: competing_measures
WITH known AS (
    SELECT catalog_pos, measure, nullif(in_record, 0) AS x, nullif(in_catalog, 0) AS y
    FROM competing_measures
)
SELECT measure,
    count(x + y) AS both_known,
    count(x) - both_known AS record_only,
    count(y) - both_known AS catalog_only,
    count(catalog_pos) - count(coalesce(x, y)) AS neither,
    count(*) FILTER (abs(x - y) < 0.25) AS agreeing,
    avg(abs(x - y)) AS mean_abs_diff,
    nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
FROM unnest(['runtime', 'budget', 'revenue']) AS measures (measure) LEFT JOIN known USING (measure)
GROUP BY measure
