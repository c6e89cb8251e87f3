-- uses: typed_lines
SELECT feed_id, date_trunc('hour', landed_at) AS hour_start,
    CAST(sum(n_copies) AS BIGINT) AS n_delivered, count(*) AS n_lines,
    count(*) FILTER (CAST(landed_at AS DATE) >= snapshot_date + 2) AS n_late,
    count(metric_id) FILTER (price IS NULL) AS n_unpriced
FROM typed_lines
GROUP BY feed_id, hour_start
