-- uses: snapshot_manifest
SELECT feed_id, folder, snapshot_date, label, count(*) AS n_files,
    max(version_no) + 1 AS next_version,
    list_contains(list(version_no), count(*) + 1) AS count_collides,
    snapshot_date || ' ~ ' || label || ' ~ v' || next_version || '.' || split(folder, '_')[-1]
        AS next_name,
    label || ' ' || snapshot_date || '.' || split(folder, '_')[-1] AS plain_name
FROM snapshot_manifest
WHERE is_valid
GROUP BY feed_id, folder, snapshot_date, label
