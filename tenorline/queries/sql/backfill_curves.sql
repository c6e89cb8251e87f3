-- uses: snapshot_curves, snapshot_dates
SELECT * FROM snapshot_curves SEMI JOIN snapshot_dates USING (feed_id, snapshot_date, version_no)
