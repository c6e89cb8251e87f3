-- uses: curve_history, backfill_curves
SELECT h.feed_id, h.snapshot_date, f.file_name AS origin,
    h.* EXCLUDE (feed_id, snapshot_date, curve_file_id)
FROM curve_history h
ANTI JOIN backfill_curves USING (feed_id, snapshot_date)
JOIN curve_files f USING (curve_file_id)
UNION ALL
SELECT feed_id, snapshot_date, 'new', * EXCLUDE (feed_id, snapshot_date, version_no)
FROM backfill_curves
QUALIFY tenor <= max(CASE WHEN wti + usgc_ulsd + usgc_hsfo IS NOT NULL THEN tenor END)
    OVER (PARTITION BY feed_id, snapshot_date)
