-- uses: daily_price_changes
SELECT feed_id, metric_id, month_rank, snapshot_date, price, prev_date, prev_price,
    if(price > prev_price, 'up', 'down') AS direction
FROM daily_price_changes
WHERE abs(price - prev_price) > 0.0625 * abs(prev_price)
