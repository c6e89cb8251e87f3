-- uses: latest_versions
WITH dates AS (
    SELECT feed_id,
        CAST(max(landed_at::DATE - snapshot_date) FILTER (q.version_no = l.version_no) AS INT)
            AS lag_days,
        count(DISTINCT q.version_no) > 1 AS was_rerun
    FROM quote_rows q JOIN latest_versions l USING (feed_id, snapshot_date)
    GROUP BY feed_id, snapshot_date
)
SELECT feed_id, lag_days, count(*) AS n_dates, count(*) FILTER (was_rerun) AS n_rerun, share_final
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed_id ORDER BY lag_days) AS share_final FROM dates)
GROUP BY feed_id, lag_days, share_final
