-- uses: typed_lines
WITH checked AS (
    SELECT feed_id, snapshot_date, version_no, row_pos, metric_id,
        CASE WHEN metric_id IS NULL THEN [CASE WHEN row_pos != 0 THEN ['no_product', month_label] END]
        ELSE [
            CASE WHEN month_rank IS NULL THEN ['bad_month', month_label] END,
            CASE WHEN price IS NULL AND trim(prior_settle, ' ') != '-'
                 THEN ['bad_price', prior_settle] END,
            CASE WHEN updated_date IS NULL AND trim(updated, ' ') != '-'
                 THEN ['bad_stamp', updated] END,
            CASE WHEN collected_date IS NULL THEN ['bad_date', collected_text] END,
            CASE WHEN month_rank IS NOT NULL AND row_pos < max(row_pos) OVER cell
                 THEN ['repeated_cell', month_label] END]
        END AS faults
    FROM typed_lines
    WINDOW cell AS (PARTITION BY feed_id, snapshot_date, version_no, metric_id, month_rank)
)
SELECT feed_id, snapshot_date, version_no, row_pos, fault[1] AS reason, metric_id,
    fault[2] AS raw_value
FROM (SELECT *, unnest(faults) AS fault FROM checked)
WHERE fault IS NOT NULL
