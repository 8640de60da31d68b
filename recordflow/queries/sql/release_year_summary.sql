-- uses: reconcile_movies
SELECT year(release_date)::INT AS release_year, count(*) AS films,
    sum(budget) FILTER (budget > 0) AS total_budget,
    sum(revenue) FILTER (revenue > 0) AS total_revenue,
    median(runtime) FILTER (runtime > 0) AS median_runtime,
    median(revenue / budget) FILTER (revenue > 0 AND budget > 0) AS median_return
FROM (SELECT DISTINCT * FROM reconcile_movies WHERE release_date IS NOT NULL)
GROUP BY release_year
