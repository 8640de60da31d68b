-- uses: competing_measures
WITH points AS (
    SELECT measure, coalesce(in_record, 0) AS x, coalesce(in_catalog, 0) AS y
    FROM competing_measures
    WHERE measure <> 'revenue' OR in_record < 1e9
    UNION ALL
    SELECT 'release_date', release_date_wiki - DATE '1970-01-01',
        release_date_kaggle - DATE '1970-01-01'
    FROM flagged_pairs
    WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
),
axes AS (
    SELECT measure, min(x) AS x0, max(x) - min(x) AS dx, min(y) AS y0, max(y) - min(y) AS dy
    FROM points
    GROUP BY measure
),
placed AS (
    SELECT measure, x,
        if(dx = 0, 0, least(floor(10 * (x - x0) / dx), 9)) AS x_bin,
        if(dy = 0, 0, least(floor(10 * (y - y0) / dy), 9)) AS y_bin
    FROM points JOIN axes USING (measure)
),
grid AS (
    SELECT measure, i::INT AS x_bin, j::INT AS y_bin, x0 + i * dx / 10 AS x_low,
        y0 + j * dy / 10 AS y_low
    FROM axes, range(10) AS a (i), range(10) AS b (j)
)
SELECT grid.*, count(x) AS films
FROM grid LEFT JOIN placed USING (measure, x_bin, y_bin)
GROUP BY ALL
