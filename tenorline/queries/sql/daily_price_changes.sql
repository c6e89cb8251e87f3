-- uses: priced_settles
SELECT feed_id, metric_id, month_rank, snapshot_date, price,
    lag(snapshot_date) OVER series AS prev_date, lag(price) OVER series AS prev_price,
    price - prev_price AS price_change,
    CASE WHEN prev_price > 0 THEN 100 * price_change / prev_price END AS pct_change
FROM priced_settles
WINDOW series AS (PARTITION BY feed_id, metric_id, month_rank ORDER BY snapshot_date)
