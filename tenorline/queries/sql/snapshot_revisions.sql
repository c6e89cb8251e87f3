-- uses: snapshot_cells
WITH reruns AS (
    SELECT *, lag(version_no) OVER (PARTITION BY feed_id, snapshot_date ORDER BY version_no)
        AS prev_version_no
    FROM (SELECT DISTINCT feed_id, snapshot_date, version_no FROM quote_rows)
    QUALIFY prev_version_no IS NOT NULL
), new_cells AS (
    SELECT r.*, metric_id, month_rank, price AS new_price, true AS in_new
    FROM reruns r JOIN snapshot_cells USING (feed_id, snapshot_date, version_no)
), old_cells AS (
    SELECT r.*, metric_id, month_rank, price AS old_price, true AS in_old
    FROM reruns r JOIN snapshot_cells c
        ON r.feed_id = c.feed_id AND r.snapshot_date = c.snapshot_date
        AND r.prev_version_no = c.version_no
)
SELECT feed_id, snapshot_date, version_no, metric_id, month_rank, prev_version_no,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    old_price, new_price
FROM new_cells FULL JOIN old_cells
    USING (feed_id, snapshot_date, version_no, prev_version_no, metric_id, month_rank)
WHERE in_old IS NULL OR in_new IS NULL OR old_price IS DISTINCT FROM new_price
