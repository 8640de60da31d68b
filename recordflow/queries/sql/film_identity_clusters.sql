-- uses: typed_pages, clean_catalog
WITH RECURSIVE keyed AS (
    SELECT {side: 'record', pos: pos} AS member,
        unnest(['code ' || imdb_id, 'page ' || nullif(url, '')]) AS key
    FROM typed_pages
    WHERE file_id IS NULL
    UNION ALL
    SELECT {side: 'catalog', pos: catalog_pos},
        unnest([if(regexp_full_match(imdb_id, 'tt\d{7}'), 'code ' || imdb_id, NULL), 'id ' || id])
    FROM clean_catalog
),
reach (member, other) AS (
    SELECT member, member FROM keyed
    UNION
    SELECT DISTINCT seen.member, keyed.member
    FROM (SELECT DISTINCT reach.member, key FROM reach JOIN keyed ON keyed.member = other) AS seen
    JOIN keyed USING (key)
)
SELECT member.side, member.pos, min(other).side AS cluster_side, min(other).pos AS cluster_pos,
    count(*) AS cluster_size
FROM reach
GROUP BY member
