-- uses: record_fields
SELECT record_pos, field, source_key, items FROM record_fields
