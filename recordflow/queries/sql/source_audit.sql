-- uses: domain_violations, cast_failures, non_string_values, unmatched_values
-- uses: column_mismatches, missing_rows, conflict_rows
SELECT 'domain_violations' AS check_name, count(*) AS findings FROM domain_violations
UNION ALL SELECT 'cast_failures', count(*) FROM cast_failures
UNION ALL SELECT 'non_string_values', count(*) FROM non_string_values
UNION ALL SELECT 'unmatched_values', count(*) FROM unmatched_values
UNION ALL SELECT 'column_mismatches', count(*) FROM column_mismatches
UNION ALL SELECT 'missing_rows', count(*) FROM missing_rows
UNION ALL SELECT 'conflict_rows', count(*) FROM conflict_rows
