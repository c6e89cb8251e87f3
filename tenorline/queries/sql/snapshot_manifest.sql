WITH named AS (
    SELECT *,
        regexp_extract(file_name, '^(\d{4}-\d\d-\d\d) ~ ([^~]+) ~ v(\d{1,9})\.([A-Za-z0-9]+)$',
                       ['day', 'label', 'version', 'ext']) AS part
    FROM folder_listing
    WHERE NOT is_dir
)
SELECT entry_id, feed_id, folder, file_name, modified_at,
    coalesce(try_cast(part.day AS DATE) >= DATE '0001-01-01', false) AS is_valid,
    CASE WHEN is_valid THEN try_cast(part.day AS DATE) END AS snapshot_date,
    CASE WHEN is_valid THEN part.label END AS label,
    CASE WHEN is_valid THEN try_cast(part.version AS INT) END AS version_no,
    CASE WHEN is_valid THEN part.ext END AS ext
FROM named
