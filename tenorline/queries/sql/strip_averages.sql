-- uses: priced_settles
WITH strips AS (
    SELECT *, unnest([year(delivery)::VARCHAR, year(delivery) || '-Q' || quarter(delivery)]) AS strip
    FROM (SELECT *, make_date(month_rank // 100, month_rank % 100, 1) AS delivery FROM priced_settles)
)
SELECT feed_id, snapshot_date, metric_id, strip, count(*) AS n_months, avg(price) AS avg_price,
    n_months = if(strip LIKE '%Q%', 3, 12) AS is_complete
FROM strips
GROUP BY feed_id, snapshot_date, metric_id, strip
