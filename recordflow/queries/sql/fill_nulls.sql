-- uses: left_enrich
SELECT * REPLACE (coalesce(ratings, 0) AS ratings, coalesce(stars, 0) AS stars) FROM left_enrich
