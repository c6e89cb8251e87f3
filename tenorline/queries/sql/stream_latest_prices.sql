-- uses: clean_quotes
SELECT feed_id, metric_id, month_rank, snapshot_date, version_no, price,
    min(price) OVER series AS low_price, max(price) OVER series AS high_price,
    min(snapshot_date) OVER series AS first_date
FROM clean_quotes
WHERE month_rank IS NOT NULL AND price IS NOT NULL
WINDOW series AS (PARTITION BY feed_id, metric_id, month_rank)
QUALIFY row_number() OVER (series ORDER BY snapshot_date DESC, version_no DESC, row_pos DESC) = 1
