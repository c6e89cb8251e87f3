-- uses: snapshot_manifest
WITH listed AS (
    SELECT feed_id, snapshot_date AS capture_date, label AS metric_id, max(version_no) AS highest
    FROM snapshot_manifest
    WHERE is_valid AND folder = 'outputs_txt'
    GROUP BY ALL
), numbered AS (
    SELECT *,
        CAST(coalesce(highest, 0) + row_number() OVER (
            PARTITION BY feed_id, capture_date, metric_id ORDER BY collected_at, capture_id)
            AS INT) AS version_no
    FROM (SELECT *, CAST(collected_at AS DATE) AS capture_date FROM page_captures)
    LEFT JOIN listed USING (feed_id, capture_date, metric_id)
    WHERE html IS NOT NULL
)
SELECT capture_id, feed_id, capture_date, metric_id, version_no,
    capture_date || ' ~ ' || metric_id || ' ~ v' || version_no || '.txt' AS file_name,
    strlen(html) AS n_bytes, md5(html) AS page_md5
FROM numbered
