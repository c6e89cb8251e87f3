SELECT feed_id, snapshot_date, max(version_no) AS version_no FROM quote_rows GROUP BY ALL
