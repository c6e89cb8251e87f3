-- uses: published_rows, valid_files
SELECT * EXCLUDE (is_complete, last_pos, cut_pos)
FROM published_rows SEMI JOIN valid_files USING (curve_file_id)
WHERE CASE WHEN cut_pos = last_pos THEN true
           WHEN cut_pos IS NULL THEN row_pos < last_pos
           ELSE row_pos < cut_pos END
