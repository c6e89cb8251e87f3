-- uses: published_rows, valid_files
SELECT * EXCLUDE (is_complete, last_pos, cut_pos)
FROM published_rows SEMI JOIN valid_files USING (curve_file_id)
WHERE row_pos <= cut_pos
