-- uses: snapshot_curves, latest_versions
SELECT * FROM snapshot_curves SEMI JOIN latest_versions USING (feed_id, snapshot_date, version_no)
