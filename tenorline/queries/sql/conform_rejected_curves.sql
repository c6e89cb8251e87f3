-- uses: published_rows, schema_check
WITH recoverable AS (
    SELECT curve_file_id
    FROM curve_files f JOIN schema_check USING (curve_file_id)
    WHERE status = 'rejected' AND NOT EXISTS (
        SELECT 1 FROM template_columns t
        WHERE (SELECT count(*) FROM unnest(f.col_names) AS u(name) WHERE name = t.col_name) != 1)
)
SELECT * EXCLUDE (is_complete, last_pos, cut_pos)
FROM published_rows SEMI JOIN recoverable USING (curve_file_id)
