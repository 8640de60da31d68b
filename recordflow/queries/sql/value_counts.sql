-- uses: drop_conflicts
SELECT column_name, items, count(*) AS films,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS place
FROM (
    SELECT unnest(['languages', 'original_language', 'video']) AS column_name,
        unnest([
            languages, if(original_language IS NULL, NULL, [original_language]), [video::VARCHAR]
        ]) AS items
    FROM drop_conflicts
)
GROUP BY column_name, items
