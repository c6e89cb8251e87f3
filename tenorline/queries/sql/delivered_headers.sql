-- uses: delivered_records
SELECT file_id, feed_id, file_name, modified_at,
    list_transform(fields, lambda name: replace(replace(lower(name), ' ', '_'), '_/_', '_'))
        AS header
FROM inbox_files JOIN delivered_records USING (file_id)
WHERE record_no = 1
