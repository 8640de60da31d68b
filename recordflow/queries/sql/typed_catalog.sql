-- uses: catalog_numbers
-- The cleaned rows of the first load and of the deliveries.
SELECT r.* EXCLUDE (adult) REPLACE (
    n.budget AS budget, n.id AS id, n.popularity AS popularity, n.release_date AS release_date,
    n.revenue AS revenue, n.runtime AS runtime, n.vote_average AS vote_average,
    n.vote_count AS vote_count, coalesce(video = 'True', FALSE) AS video)
FROM (SELECT file_id, pos, nullif(COLUMNS(* EXCLUDE (file_id, pos)), '') FROM catalog_rows) AS r
JOIN catalog_numbers AS n ON n.pos = r.pos AND n.file_id IS NOT DISTINCT FROM r.file_id
WHERE adult = 'False' AND NOT refused
