-- uses: delivered_catalog
-- All raw catalog rows. Those of the first load have a null file_id.
SELECT NULL::BIGINT AS file_id, catalog_pos AS pos,
    * EXCLUDE (catalog_pos) REPLACE (id::VARCHAR AS id)
FROM film_catalog
UNION ALL BY NAME
SELECT * EXCLUDE (arrived_at) FROM delivered_catalog
