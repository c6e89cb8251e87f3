-- uses: typed_lines
WITH snapshots AS (
    SELECT feed_id, snapshot_date, version_no, min(landed_at) AS first_landed
    FROM quote_rows
    GROUP BY ALL
), on_hand AS (
    SELECT *
    FROM (SELECT DISTINCT feed_id, snapshot_date AS as_of_date FROM snapshots)
    JOIN snapshots USING (feed_id)
    WHERE snapshot_date <= as_of_date AND first_landed < as_of_date + INTERVAL 30 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, as_of_date ORDER BY snapshot_date DESC, version_no DESC) = 1
)
SELECT feed_id, as_of_date, metric_id, month_rank, snapshot_date, version_no, price
FROM on_hand JOIN typed_lines USING (feed_id, snapshot_date, version_no)
WHERE landed_at < as_of_date + INTERVAL 30 HOUR AND metric_id IS NOT NULL AND month_rank IS NOT NULL
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY feed_id, as_of_date, metric_id, month_rank)
