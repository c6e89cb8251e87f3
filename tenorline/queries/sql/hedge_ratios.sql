-- uses: daily_price_changes
WITH changes AS (
    SELECT *, round(price_change, 8) AS move FROM daily_price_changes WHERE abs(pct_change) < 25
)
SELECT feed_id, y.metric_id, count(*) AS n_obs,
    CASE WHEN count(DISTINCT x.move) > 1 THEN regr_slope(y.move, x.move) END AS hedge_ratio,
    CASE WHEN count(DISTINCT x.move) > 1 THEN regr_intercept(y.move, x.move) END AS intercept,
    CASE WHEN count(DISTINCT x.move) > 1 AND count(DISTINCT y.move) > 1
         THEN corr(y.move, x.move) ** 2 END AS r_squared
FROM changes y JOIN changes x USING (feed_id, month_rank, snapshot_date, prev_date)
WHERE x.metric_id = 'WTI' AND y.metric_id != 'WTI'
GROUP BY feed_id, y.metric_id
HAVING count(*) >= 10
