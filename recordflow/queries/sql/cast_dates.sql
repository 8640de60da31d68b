-- uses: strict_cast_verdicts
SELECT * FROM strict_cast_verdicts WHERE column_name = 'release_date'
