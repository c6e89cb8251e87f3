-- uses: snapshot_cells
WITH months AS (
    SELECT feed_id, snapshot_date, version_no, month_rank,
        CAST(row_number() OVER (PARTITION BY feed_id, snapshot_date, version_no ORDER BY month_rank)
             - 1 AS INT) AS tenor,
        min(month_label) AS month_label,
        max(price) FILTER (metric_id = 'Brent') AS brent,
        max(price) FILTER (metric_id = 'Gasoline-RBOB') AS gasoline_rbob,
        max(price) FILTER (metric_id = 'NYH ULSD-Heating Oil') AS nyh_ulsd_heating_oil,
        max(price) FILTER (metric_id = 'USGC-HSFO') AS usgc_hsfo_bbl,
        max(price) FILTER (metric_id = 'USGC-ULSD') AS usgc_ulsd,
        max(price) FILTER (metric_id = 'WTI') AS wti,
        any_value(updated_time_zone ORDER BY metric_id) AS updated_time_zone,
        any_value(collected_date ORDER BY metric_id) AS collected_date,
        any_value(updated_date ORDER BY metric_id) AS updated_date,
        any_value(updated_time ORDER BY metric_id) AS updated_time
    FROM snapshot_cells
    GROUP BY feed_id, snapshot_date, version_no, month_rank
)
SELECT feed_id, snapshot_date, version_no, tenor, collected_date || ' - ' || tenor AS lookup_key,
    month_label, month_rank, brent, gasoline_rbob, nyh_ulsd_heating_oil, usgc_hsfo_bbl, usgc_ulsd,
    wti, updated_time_zone, collected_date, updated_date, updated_time,
    usgc_hsfo_bbl / 42 AS usgc_hsfo
FROM months
