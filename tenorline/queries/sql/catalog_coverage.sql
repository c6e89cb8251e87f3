-- uses: settle_history
WITH mentions AS (
    SELECT feed_id, snapshot_date, metric_id, month_rank, price, false AS is_listed
    FROM settle_history
    UNION ALL
    SELECT feed_id, snapshot_date, metric_id, NULL, NULL, true
    FROM latest_versions JOIN catalog_entries USING (feed_id)
    WHERE metric_id IS NOT NULL
)
SELECT feed_id, snapshot_date, metric_id, count(month_rank) AS n_months, count(price) AS n_priced,
    max(month_rank) FILTER (price IS NOT NULL) AS last_priced_month,
    CASE WHEN NOT bool_or(is_listed) THEN 'unlisted'
         WHEN n_months = 0 THEN 'absent'
         WHEN n_priced = 0 THEN 'unpriced'
         ELSE 'ok' END AS status
FROM mentions
GROUP BY feed_id, snapshot_date, metric_id
