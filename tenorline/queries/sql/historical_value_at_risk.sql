-- uses: daily_price_changes
WITH losses AS (
    SELECT feed_id, metric_id, nearby, snapshot_date, round(-price_change, 8) AS loss
    FROM daily_price_changes JOIN settle_history USING (feed_id, metric_id, month_rank, snapshot_date)
    WHERE price_change IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER tenor AS n_obs,
        row_number() OVER (tenor ORDER BY loss DESC, snapshot_date) AS place
    FROM losses
    WINDOW tenor AS (PARTITION BY feed_id, metric_id, nearby)
)
SELECT feed_id, metric_id, nearby, n_obs, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall,
    max(loss) AS worst_loss, arg_min(snapshot_date, place) AS worst_date
FROM ranked
WHERE n_obs >= 5 AND place <= ceil(n_obs / 20)
GROUP BY feed_id, metric_id, nearby, n_obs
