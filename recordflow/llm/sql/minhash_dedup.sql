-- uses: lowered_documents
WITH RECURSIVE sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(2, len(words) - 1))
    ])) AS shingles
    FROM lowered_documents
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries AS a JOIN entries AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT r.doc_id, l.other FROM reached AS r JOIN links AS l ON l.doc_id = r.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
