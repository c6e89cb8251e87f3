-- uses: delivered_headers
SELECT file_id, feed_id, try_cast(file_name[:10] AS DATE) AS snapshot_date,
    try_cast(regexp_extract(file_name, 'v(\d+)\.\w+$', 1) AS INT) AS version_no,
    CAST(record_no - 2 AS INT) AS row_pos,
    nullif(fields[list_position(header, 'metric_id')], '') AS metric_id,
    nullif(fields[list_position(header, 'month')], '') AS month_label,
    nullif(fields[list_position(header, 'prior_settle')], '') AS prior_settle,
    nullif(fields[list_position(header, 'updated')], '') AS updated,
    nullif(fields[list_position(header, 'collected_date')], '') AS collected_date
FROM delivered_headers JOIN delivered_records USING (file_id)
WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d ~ [^~]+ ~ v\d{1,9}\.[A-Za-z0-9]+')
    AND snapshot_date >= DATE '0001-01-01'
    AND list_has_all(header, ['metric_id', 'month', 'prior_settle', 'updated', 'collected_date'])
    AND record_no > 1
    AND metric_id IS NOT NULL
