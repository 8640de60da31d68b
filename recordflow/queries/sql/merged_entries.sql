-- uses: page_entries
-- The pages' keys after synonyms are merged.
WITH precedence (target, keys) AS (
    VALUES
        ('Composer(s)', ['Theme music composer', 'Music by']),
        ('Country', ['Country of origin']),
        ('Director', ['Directed by']),
        ('Distributor', ['Distributed by']),
        ('Editor(s)', ['Edited by']),
        ('Producer(s)', ['Producer', 'Produced by']),
        ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
        ('Release date', ['Released', 'Release Date', 'Original release']),
        ('Running time', ['Length']),
        ('Writer(s)',
            ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by'])
),
synonyms AS (
    SELECT target, unnest(keys) AS field, generate_subscripts(keys, 1) AS place FROM precedence
)
SELECT file_id, pos, coalesce(target, e.field) AS field, e.field AS source_key, kind, items, text
FROM page_entries AS e LEFT JOIN synonyms USING (field)
QUALIFY row_number() OVER (
    PARTITION BY file_id, pos, coalesce(target, e.field) ORDER BY place NULLS LAST) = 1
