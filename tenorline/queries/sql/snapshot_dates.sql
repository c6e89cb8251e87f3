-- uses: snapshot_files
SELECT feed_id, snapshot_date,
    CAST(dense_rank() OVER (PARTITION BY feed_id ORDER BY snapshot_date) - 1 AS INT) AS date_pos,
    count(*) OVER (PARTITION BY feed_id, snapshot_date) AS n_files,
    version_no, file_name, modified_at
FROM snapshot_files
QUALIFY row_number() OVER (
    PARTITION BY feed_id, snapshot_date ORDER BY version_no DESC, entry_id DESC) = 1
