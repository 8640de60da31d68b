-- uses: join_sources, conflict_rows
SELECT * FROM join_sources ANTI JOIN conflict_rows USING (catalog_pos)
