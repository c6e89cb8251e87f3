-- uses: typed_lines
-- The last line for each product and month of every snapshot.
SELECT *
FROM typed_lines
WHERE metric_id IS NOT NULL AND month_rank IS NOT NULL
QUALIFY row_pos = max(row_pos) OVER (
    PARTITION BY feed_id, snapshot_date, version_no, metric_id, month_rank)
