-- uses: snapshot_curves, latest_versions
SELECT feed_id, snapshot_date, c.version_no, c.version_no = l.version_no AS is_latest,
    c.* EXCLUDE (feed_id, snapshot_date, version_no)
FROM snapshot_curves c JOIN latest_versions l USING (feed_id, snapshot_date)
