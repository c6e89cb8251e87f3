-- uses: priced_settles
WITH centred AS (
    SELECT *, median(price) OVER (PARTITION BY snapshot_date, metric_id, month_rank) AS consensus
    FROM priced_settles
)
SELECT snapshot_date, metric_id, month_rank, count(*) AS n_feeds, min(price) AS low_price,
    max(price) AS high_price, consensus, median(abs(price - consensus)) AS median_deviation
FROM centred
GROUP BY snapshot_date, metric_id, month_rank, consensus
