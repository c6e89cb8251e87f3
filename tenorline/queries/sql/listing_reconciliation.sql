-- uses: snapshot_files
WITH listed AS (
    SELECT feed_id, snapshot_date, list(DISTINCT version_no) AS listed FROM snapshot_files GROUP BY ALL
), loaded AS (
    SELECT feed_id, snapshot_date, list(DISTINCT version_no) AS loaded FROM quote_rows GROUP BY ALL
), dates AS (
    SELECT feed_id, snapshot_date, coalesce(listed, []) AS listed, coalesce(loaded, []) AS loaded
    FROM listed FULL JOIN loaded USING (feed_id, snapshot_date)
)
SELECT feed_id, snapshot_date, list_max(listed) AS listed_version, list_max(loaded) AS loaded_version,
    len(listed) - len(list_intersect(listed, loaded)) AS n_unloaded,
    len(loaded) - len(list_intersect(listed, loaded)) AS n_unlisted,
    CASE WHEN listed_version IS NULL THEN 'not_listed'
         WHEN NOT list_contains(loaded, listed_version) THEN 'not_loaded'
         WHEN loaded_version > listed_version THEN 'newer_loaded'
         ELSE 'in_step' END AS status
FROM dates
