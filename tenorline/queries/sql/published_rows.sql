-- Every published row with null for NaN, and where its file's last and last complete rows stand.
WITH cleaned AS (
    SELECT feed_id, snapshot_date, r.* REPLACE (
        if(isnan(brent), NULL, brent) AS brent,
        if(isnan(gasoline_rbob), NULL, gasoline_rbob) AS gasoline_rbob,
        if(isnan(nyh_ulsd_heating_oil), NULL, nyh_ulsd_heating_oil) AS nyh_ulsd_heating_oil,
        if(isnan(usgc_hsfo_bbl), NULL, usgc_hsfo_bbl) AS usgc_hsfo_bbl,
        if(isnan(usgc_ulsd), NULL, usgc_ulsd) AS usgc_ulsd,
        if(isnan(wti), NULL, wti) AS wti,
        if(isnan(usgc_hsfo), NULL, usgc_hsfo) AS usgc_hsfo)
    FROM curve_rows r JOIN curve_files USING (curve_file_id)
)
SELECT *, wti IS NOT NULL AND usgc_ulsd IS NOT NULL AND usgc_hsfo IS NOT NULL AS is_complete,
    max(row_pos) OVER (PARTITION BY curve_file_id) AS last_pos,
    max(CASE WHEN is_complete THEN row_pos END) OVER (PARTITION BY curve_file_id) AS cut_pos
FROM cleaned
