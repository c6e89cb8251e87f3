-- uses: backfill_curves, catalog_lines
WITH reports AS (SELECT * FROM backfill_curves WHERE tenor = 0)
SELECT feed_id, snapshot_date, 0 AS pos, 'Source' AS entry_name, 'Exchange (Prior Settle)' AS href
FROM reports
UNION ALL
SELECT feed_id, snapshot_date, 1, 'Date', CAST(collected_date AS VARCHAR) FROM reports
UNION ALL
SELECT feed_id, snapshot_date, line_no + 1, metric_id, href
FROM reports JOIN catalog_lines USING (feed_id)
