-- uses: typed_lines
SELECT feed_id, snapshot_date, version_no, row_pos, metric_id, month_rank, price, collected_date,
    updated_date, updated_time_24, updated_time, updated_time_zone
FROM typed_lines
WHERE metric_id IS NOT NULL
