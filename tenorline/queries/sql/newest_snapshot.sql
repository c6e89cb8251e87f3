-- uses: snapshot_files
WITH newest AS (
    SELECT *
    FROM snapshot_files
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY modified_at DESC, file_name DESC) = 1
)
SELECT DISTINCT feed_id, file_name, modified_at, snapshot_date, version_no, row_pos, metric_id,
    month_label, prior_settle, updated, collected_date
FROM newest JOIN quote_rows USING (feed_id, snapshot_date, version_no)
WHERE row_pos > 0
