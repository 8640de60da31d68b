-- uses: lowered_documents
-- The columns of the licence scan that concern the three commonest names.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
),
labelled AS (
    SELECT doc_id, len(words) AS n_words, [
        {start: i - 1, label: CASE
            WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
            WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END}
        FOR i IN range(1, len(words))] AS places,
        [place FOR place IN places IF place.label IS NOT NULL] AS found
    FROM worded
)
SELECT doc_id, n_words, len(found) AS n_base, found[1].start AS first_word,
    found[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([f.label FOR f IN found])), ','), '')
        AS base_labels
FROM labelled
