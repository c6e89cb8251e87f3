-- uses: priced_settles
WITH days AS (
    SELECT feed_id, metric_id, month_rank,
        CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))
             AS DATE) AS calendar_date
    FROM priced_settles
    GROUP BY feed_id, metric_id, month_rank
)
SELECT d.*, snapshot_date AS source_date, price,
    CAST(calendar_date - snapshot_date AS INT) AS age_days
FROM days d ASOF JOIN priced_settles p ON p.feed_id = d.feed_id AND p.metric_id = d.metric_id
    AND p.month_rank = d.month_rank AND calendar_date >= snapshot_date
