-- uses: schema_check
SELECT * FROM curve_files
WHERE curve_file_id IN (SELECT curve_file_id FROM schema_check WHERE status = 'valid')
