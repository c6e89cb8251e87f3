-- uses: curve_history
WITH chosen AS (
    SELECT curve_file_id, feed_id, snapshot_date
    FROM curve_files SEMI JOIN curve_history USING (curve_file_id)
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, snapshot_date ORDER BY modified_at DESC, curve_file_id DESC) = 1
), dates AS (
    SELECT feed_id, snapshot_date,
        (SELECT max(e.snapshot_date) FROM chosen e
         WHERE e.feed_id = c.feed_id AND e.snapshot_date <= c.snapshot_date - 7) AS week_date,
        (SELECT max(e.snapshot_date) FROM chosen e
         WHERE e.feed_id = c.feed_id AND e.snapshot_date <= c.snapshot_date - 30) AS month_date
    FROM chosen c
), prices AS (
    SELECT feed_id, snapshot_date, row_pos AS tenor, price_column, price
    FROM (SELECT * FROM curve_history SEMI JOIN chosen USING (curve_file_id))
    UNPIVOT (price FOR price_column IN (
        brent, gasoline_rbob, nyh_ulsd_heating_oil, usgc_hsfo, usgc_ulsd, wti))
)
SELECT p.*, week_date, p.price - w.price AS week_change, month_date, p.price - m.price AS month_change
FROM prices p JOIN dates USING (feed_id, snapshot_date)
LEFT JOIN prices w ON w.feed_id = p.feed_id AND w.snapshot_date = week_date
    AND w.tenor = p.tenor AND w.price_column = p.price_column
LEFT JOIN prices m ON m.feed_id = p.feed_id AND m.snapshot_date = month_date
    AND m.tenor = p.tenor AND m.price_column = p.price_column
