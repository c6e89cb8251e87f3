-- uses: priced_settles
WITH moves AS (
    SELECT feed_id, metric_id, month_rank, snapshot_date,
        ln(price / lag(price) OVER (PARTITION BY feed_id, metric_id, month_rank
                                    ORDER BY snapshot_date)) AS log_return
    FROM priced_settles
    WHERE price > 0
    QUALIFY log_return IS NOT NULL
)
SELECT *, CAST(count(*) OVER recent AS INT) AS n_returns,
    CASE WHEN n_returns >= 5 THEN stddev_samp(log_return) OVER recent * sqrt(252) END AS volatility
FROM moves
WINDOW recent AS (
    PARTITION BY feed_id, metric_id, month_rank ORDER BY snapshot_date ROWS 19 PRECEDING)
