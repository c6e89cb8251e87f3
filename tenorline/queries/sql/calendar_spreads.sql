-- uses: priced_settles
SELECT feed_id, snapshot_date, metric_id, a.month_rank AS near_month, b.month_rank AS far_month,
    b.month_no - a.month_no AS months_apart, a.price - b.price AS spread
FROM priced_settles a JOIN priced_settles b USING (feed_id, snapshot_date, metric_id)
WHERE months_apart IN (1, 3, 6, 12)
