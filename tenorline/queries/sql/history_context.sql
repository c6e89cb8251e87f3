-- uses: curve_history, catalog_lines
WITH reports AS (
    SELECT feed_id, min(collected_date) AS first_date, max(collected_date) AS last_date
    FROM curve_history
    GROUP BY feed_id
)
SELECT feed_id, 0 AS pos, 'Source' AS entry_name, 'Exchange (Prior Settle)' AS href FROM reports
UNION ALL
SELECT feed_id, 1, 'First Date in File', CAST(first_date AS VARCHAR) FROM reports
UNION ALL
SELECT feed_id, 2, 'Last Date in File', CAST(last_date AS VARCHAR) FROM reports
UNION ALL
SELECT feed_id, line_no + 2, metric_id, href FROM reports JOIN catalog_lines USING (feed_id)
