-- uses: priced_settles
WITH fronts AS (
    SELECT feed_id, metric_id, snapshot_date,
        max(month_rank) OVER by_date AS front_month,
        max(month_rank) OVER (by_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_month
    FROM settle_history
    WHERE nearby = 1
    WINDOW by_date AS (PARTITION BY feed_id, metric_id ORDER BY snapshot_date)
), gaps AS (
    SELECT f.feed_id, f.metric_id, f.snapshot_date, arg_max(n.price - o.price, n.snapshot_date) AS gap
    FROM fronts f
    JOIN priced_settles n ON n.feed_id = f.feed_id AND n.metric_id = f.metric_id
        AND n.month_rank = front_month AND n.snapshot_date < f.snapshot_date
    JOIN priced_settles o ON o.feed_id = f.feed_id AND o.metric_id = f.metric_id
        AND o.month_rank = old_month AND o.snapshot_date = n.snapshot_date
    WHERE front_month != old_month
    GROUP BY ALL
)
SELECT feed_id, metric_id, snapshot_date, front_month, price,
    coalesce(front_month != old_month, false) AS is_roll, coalesce(gap, 0) AS roll_gap,
    price + coalesce(sum(gap) OVER (PARTITION BY feed_id, metric_id ORDER BY snapshot_date
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS adjusted_price
FROM fronts
LEFT JOIN gaps USING (feed_id, metric_id, snapshot_date)
LEFT JOIN (SELECT *, month_rank AS front_month FROM priced_settles)
    USING (feed_id, metric_id, snapshot_date, front_month)
