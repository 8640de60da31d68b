-- uses: merged_entries
-- The merged fields of the first load's records.
SELECT pos AS record_pos, * EXCLUDE (file_id, pos) FROM merged_entries WHERE file_id IS NULL
