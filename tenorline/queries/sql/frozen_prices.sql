-- uses: priced_settles
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY feed_id, metric_id ORDER BY snapshot_date) AS date_no
    FROM priced_settles
), days AS (
    SELECT a.feed_id, a.metric_id, a.snapshot_date,
        coalesce(bool_and(a.price = b.price), false) AS repeats
    FROM numbered a LEFT JOIN numbered b
        ON a.feed_id = b.feed_id AND a.metric_id = b.metric_id AND a.month_rank = b.month_rank
        AND a.date_no = b.date_no + 1
    GROUP BY ALL
), stretches AS (
    SELECT *, count(*) FILTER (NOT repeats)
        OVER (PARTITION BY feed_id, metric_id ORDER BY snapshot_date) AS stretch
    FROM days
)
SELECT feed_id, metric_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*) AS n_dates
FROM stretches
GROUP BY feed_id, metric_id, stretch
HAVING count(*) >= 3
