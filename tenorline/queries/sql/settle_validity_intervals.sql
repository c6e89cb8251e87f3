-- uses: snapshot_cells
WITH starts AS (
    SELECT feed_id, metric_id, month_rank, snapshot_date, version_no, price,
        row_number() OVER series AS position,
        count(*) OVER (PARTITION BY feed_id, metric_id, month_rank) AS n_rows
    FROM snapshot_cells
    WHERE price IS NOT NULL
    WINDOW series AS (PARTITION BY feed_id, metric_id, month_rank ORDER BY snapshot_date, version_no)
    QUALIFY price IS DISTINCT FROM lag(price) OVER series
)
SELECT feed_id, metric_id, month_rank, snapshot_date AS from_date, version_no AS from_version,
    lead(snapshot_date) OVER series AS to_date, lead(version_no) OVER series AS to_version, price,
    coalesce(lead(position) OVER series, n_rows + 1) - position AS n_snapshots,
    to_date IS NULL AS is_current
FROM starts
WINDOW series AS (PARTITION BY feed_id, metric_id, month_rank ORDER BY position)
