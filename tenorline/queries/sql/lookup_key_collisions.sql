-- uses: curve_history
SELECT h.feed_id, lookup_key, count(*) AS n_rows, count(DISTINCT curve_file_id) AS n_files,
    count(DISTINCT h.snapshot_date) AS n_dates,
    count(DISTINCT (month_rank, brent, gasoline_rbob, nyh_ulsd_heating_oil, usgc_hsfo_bbl,
                    usgc_ulsd, wti, usgc_hsfo)) > 1 AS is_conflict,
    last(curve_file_id ORDER BY modified_at, curve_file_id) AS newest_file_id
FROM curve_history h JOIN curve_files USING (curve_file_id)
WHERE lookup_key IS NOT NULL
GROUP BY h.feed_id, lookup_key
HAVING count(*) > 1
