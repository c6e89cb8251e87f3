-- uses: backfill_curves, snapshot_cells, display_names
WITH suppliers AS (
    SELECT *
    FROM snapshot_cells JOIN display_names USING (feed_id, metric_id)
    QUALIFY metric_id = min(metric_id) OVER (
        PARTITION BY feed_id, snapshot_date, version_no, month_rank, display_name)
), prices AS (
    SELECT feed_id, snapshot_date, version_no, month_rank,
        max(price) FILTER (display_name = 'Brent') AS brent,
        max(price) FILTER (display_name = 'NYH ULSD-Heating Oil') AS nyh_ulsd_heating_oil,
        max(price) FILTER (display_name = 'USGC-HSFO (/bbl)') AS usgc_hsfo_bbl,
        max(price) FILTER (display_name = 'USGC-ULSD') AS usgc_ulsd,
        max(price) FILTER (display_name = 'WTI') AS wti,
        max(price) FILTER (display_name = 'BUTANE, LAKESIDE') AS butane_lakeside,
        max(price) FILTER (display_name = 'GASÓLEO COSTA NORTE') AS gasoleo_costa_norte
    FROM suppliers
    GROUP BY feed_id, snapshot_date, version_no, month_rank
)
SELECT feed_id, snapshot_date, version_no, tenor, lookup_key, month_label, month_rank,
    p.brent, p.nyh_ulsd_heating_oil, p.usgc_hsfo_bbl, p.usgc_ulsd, p.wti,
    updated_time_zone, collected_date, updated_date, updated_time,
    p.usgc_hsfo_bbl / 42 AS usgc_hsfo, butane_lakeside, gasoleo_costa_norte
FROM backfill_curves JOIN prices p USING (feed_id, snapshot_date, version_no, month_rank)
