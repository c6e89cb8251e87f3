-- uses: backfill_curves, valid_files
WITH dates AS (
    SELECT d.*,
        (SELECT max(f.modified_at) FROM valid_files f
         WHERE f.feed_id = d.feed_id AND f.snapshot_date = d.snapshot_date) AS published_at,
        (SELECT count(*) FROM backfill_curves c
         WHERE c.feed_id = d.feed_id AND c.snapshot_date = d.snapshot_date) AS n_rows
    FROM snapshot_dates d
)
SELECT feed_id, snapshot_date, version_no, published_at,
    CASE WHEN published_at IS NULL THEN 'missing'
         WHEN published_at < modified_at THEN 'stale'
         ELSE 'current' END AS status,
    if(status = 'current', 0, n_rows) AS rows_built
FROM dates
