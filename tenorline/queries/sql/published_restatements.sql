-- uses: published_rows, valid_files, backfill_curves
WITH files AS (
    SELECT curve_file_id, feed_id, snapshot_date
    FROM valid_files SEMI JOIN backfill_curves USING (feed_id, snapshot_date)
), sides AS (
    SELECT *, 'published' AS side
    FROM published_rows SEMI JOIN files USING (curve_file_id)
    WHERE month_rank IS NOT NULL
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY curve_file_id, month_rank)
    UNION ALL BY NAME
    SELECT *, 'rebuilt' AS side FROM backfill_curves JOIN files USING (feed_id, snapshot_date)
)
SELECT curve_file_id, feed_id, snapshot_date, month_rank, price_column,
    max(price) FILTER (side = 'published') AS published,
    max(price) FILTER (side = 'rebuilt') AS rebuilt
FROM sides UNPIVOT (price FOR price_column IN (
    brent, gasoline_rbob, nyh_ulsd_heating_oil, usgc_hsfo_bbl, usgc_ulsd, wti))
GROUP BY curve_file_id, feed_id, snapshot_date, month_rank, price_column
HAVING count(*) = 1 OR abs(published - rebuilt) > 0.000001
