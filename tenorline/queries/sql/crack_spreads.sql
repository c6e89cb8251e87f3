-- uses: curve_history
SELECT feed_id, snapshot_date, curve_file_id, row_pos, month_rank,
    42 * gasoline_rbob - wti AS gasoline_crack,
    42 * nyh_ulsd_heating_oil - wti AS diesel_crack,
    (2 * gasoline_crack + diesel_crack) / 3 AS crack_321,
    usgc_hsfo_bbl - wti AS hsfo_crack,
    brent - wti AS brent_wti,
    42 * usgc_ulsd - usgc_hsfo_bbl AS ulsd_hsfo
FROM curve_history
