-- uses: priced_settles
SELECT feed_id, metric_id, month_rank, snapshot_date, price,
    median(price) OVER around AS local_median,
    CAST(count(*) OVER around AS INT) AS n_neighbours
FROM priced_settles
WINDOW around AS (PARTITION BY feed_id, metric_id, month_rank ORDER BY snapshot_date
                  ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY n_neighbours >= 3 AND abs(price - local_median) > 0.25 * abs(local_median)
