-- uses: schema_check
WITH counted AS (
    SELECT curve_file_id, feed_id, fingerprint,
        count(*) OVER (PARTITION BY feed_id, fingerprint) AS n_alike
    FROM schema_check
    WHERE status IN ('valid', 'rejected')
)
SELECT *,
    first(fingerprint) OVER (PARTITION BY feed_id ORDER BY n_alike DESC, fingerprint)
        AS majority_fingerprint,
    fingerprint = majority_fingerprint AS is_majority
FROM counted
