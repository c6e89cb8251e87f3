-- uses: curve_history
-- Holds for prices from 0.0001 to 1e16 in size, which DuckDB prints without an exponent.
WITH cells AS (
    SELECT feed_id, unnest(range(14)) AS col_pos,
        unnest([lookup_key, month_label, month_rank::VARCHAR, brent::VARCHAR, gasoline_rbob::VARCHAR,
                nyh_ulsd_heating_oil::VARCHAR, usgc_hsfo_bbl::VARCHAR, usgc_ulsd::VARCHAR,
                wti::VARCHAR, updated_time_zone, collected_date::VARCHAR, updated_date::VARCHAR,
                updated_time, usgc_hsfo::VARCHAR]) AS shown
    FROM curve_history
)
SELECT feed_id, t.col_pos, col_name,
    CAST(1 + greatest(length(col_name), max(length(coalesce(shown, 'nan')))) AS INT) AS width
FROM cells JOIN template_columns t USING (col_pos)
GROUP BY feed_id, t.col_pos, col_name
