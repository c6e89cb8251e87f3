-- uses: daily_price_changes
SELECT feed_id, a.metric_id AS product_a, b.metric_id AS product_b, count(*) AS n_obs,
    CASE WHEN count(DISTINCT a.pct_change) > 1 AND count(DISTINCT b.pct_change) > 1
         THEN corr(a.pct_change, b.pct_change) END AS correlation,
    avg(CAST(a.pct_change * b.pct_change > 0 AS INT)) AS same_direction
FROM daily_price_changes a
JOIN daily_price_changes b USING (feed_id, month_rank, snapshot_date, prev_date)
WHERE a.metric_id < b.metric_id AND a.pct_change IS NOT NULL AND b.pct_change IS NOT NULL
GROUP BY feed_id, product_a, product_b
HAVING count(*) >= 10
