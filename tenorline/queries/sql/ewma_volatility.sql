-- uses: rolling_volatility
WITH RECURSIVE squares AS MATERIALIZED (
    SELECT feed_id, metric_id, month_rank, snapshot_date, log_return * log_return AS square,
        row_number() OVER (PARTITION BY feed_id, metric_id, month_rank ORDER BY snapshot_date) AS n
    FROM rolling_volatility
), steps AS (
    SELECT feed_id, metric_id, month_rank, snapshot_date, false AS is_capped, 0.0004::DOUBLE AS v, n
    FROM squares
    WHERE n = 1
    UNION ALL
    SELECT feed_id, metric_id, month_rank, squares.snapshot_date, square > 16 * v,
        0.94 * v + 0.06 * least(square, 16 * v), n + 1
    FROM steps JOIN squares USING (feed_id, metric_id, month_rank, n)
)
SELECT feed_id, metric_id, month_rank, snapshot_date, is_capped, sqrt(252 * v) AS volatility
FROM steps
WHERE n > 1
