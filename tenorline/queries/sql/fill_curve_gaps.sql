-- uses: priced_settles
WITH months AS (
    SELECT feed_id, snapshot_date, metric_id,
        CAST(unnest(generate_series(min(month_no), max(month_no))) AS INT) AS n
    FROM priced_settles
    GROUP BY feed_id, snapshot_date, metric_id
)
SELECT m.feed_id, m.snapshot_date, m.metric_id, n // 12 * 100 + n % 12 + 1 AS month_rank,
    if(a.month_no = n, a.price,
       (a.price * (b.month_no - n) + b.price * (n - a.month_no)) / (b.month_no - a.month_no))
        AS price,
    a.month_no != n AS is_filled
FROM months m
ASOF JOIN priced_settles a ON a.feed_id = m.feed_id AND a.snapshot_date = m.snapshot_date
    AND a.metric_id = m.metric_id AND n >= a.month_no
ASOF JOIN priced_settles b ON b.feed_id = m.feed_id AND b.snapshot_date = m.snapshot_date
    AND b.metric_id = m.metric_id AND n <= b.month_no
