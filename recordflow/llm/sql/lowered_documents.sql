-- Every text with A to Z in lower case, and its words between white space.
SELECT doc_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS lowered,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
FROM documents
