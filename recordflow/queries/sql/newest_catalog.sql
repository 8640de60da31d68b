-- uses: typed_catalog
-- Each id's newest cleaned row, from the deliveries or else the first load.
SELECT *
FROM typed_catalog
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC NULLS LAST, pos DESC) = 1
