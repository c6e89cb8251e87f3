-- uses: priced_settles
SELECT feed_id, metric_id, month_rank, CAST(strftime(snapshot_date, '%Y%m') AS INT) AS trade_month,
    count(*) AS n_days, first(price ORDER BY snapshot_date) AS first_settle,
    max(price) AS high_settle, min(price) AS low_settle,
    last(price ORDER BY snapshot_date) AS last_settle, avg(price) AS avg_settle
FROM priced_settles
GROUP BY feed_id, metric_id, month_rank, trade_month
