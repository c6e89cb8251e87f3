-- uses: priced_settles
WITH slopes AS (
    SELECT feed_id, metric_id, snapshot_date, b.price - a.price AS slope,
        CASE sign(slope) WHEN 1 THEN 'contango' WHEN -1 THEN 'backwardation' ELSE 'flat' END AS regime
    FROM priced_settles a JOIN priced_settles b USING (feed_id, snapshot_date, metric_id)
    WHERE a.nearby = 1 AND b.nearby = 6
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, metric_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY feed_id, metric_id, regime ORDER BY snapshot_date)
        AS stretch
    FROM slopes
)
SELECT feed_id, metric_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, regime,
    count(*) AS n_dates, if(regime = 'contango', max(slope), min(slope)) AS peak_slope
FROM stretches
GROUP BY feed_id, metric_id, regime, stretch
