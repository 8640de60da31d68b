-- uses: clean_catalog
-- Ten bins each for the ratings and for the catalog's mean votes.
WITH points AS (
    SELECT 'rating' AS measure, rating AS v FROM film_ratings WHERE isfinite(rating)
    UNION ALL
    SELECT 'vote', vote_average FROM clean_catalog WHERE vote_average IS NOT NULL
),
axes AS (
    SELECT measure, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low,
        max(v) + margin AS high
    FROM points
    GROUP BY measure
)
SELECT measure, bin::INT AS bin, low + bin * (high - low) / 10 AS bin_low,
    low + (bin + 1) * (high - low) / 10 AS bin_high,
    count(*) FILTER (bin = least(floor(10 * (v - low) / (high - low)), 9)) AS total
FROM points JOIN axes USING (measure), range(10) AS bins (bin)
GROUP BY ALL
