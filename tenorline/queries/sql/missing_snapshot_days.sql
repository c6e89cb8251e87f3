-- uses: latest_versions
WITH calendar AS (
    SELECT feed_id,
        CAST(unnest(generate_series(min(snapshot_date), (SELECT max(snapshot_date) FROM quote_rows),
                                    INTERVAL 1 DAY)) AS DATE) AS snapshot_date
    FROM quote_rows
    GROUP BY feed_id
), due AS (
    SELECT *, count(version_no) OVER (PARTITION BY feed_id ORDER BY snapshot_date) AS n_met,
        max(snapshot_date) OVER (PARTITION BY feed_id) AS last_due
    FROM calendar LEFT JOIN latest_versions USING (feed_id, snapshot_date)
    WHERE isodow(snapshot_date) <= 5
)
SELECT feed_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, count(*) AS n_days,
    last_day = last_due AS is_ongoing
FROM due
WHERE version_no IS NULL
GROUP BY feed_id, n_met, last_due
