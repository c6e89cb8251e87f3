-- uses: typed_lines
SELECT feed_id, snapshot_date, version_no, CAST(sum(n_copies) AS BIGINT) AS n_delivered,
    count(*) AS n_lines,
    list(row_pos::BIGINT ORDER BY row_pos) = range(count(*)) AS is_whole,
    bool_or(row_pos = 0 AND metric_id IS NULL) AS has_second_header,
    count(metric_id) AS n_quotes,
    count(DISTINCT metric_id) AS n_products,
    count(metric_id) FILTER (month_rank IS NOT NULL AND price IS NOT NULL) AS n_priced,
    count(metric_id) FILTER (updated_date < collected_date) AS n_stale,
    count(metric_id) FILTER (collected_date != snapshot_date) AS n_other_day
FROM typed_lines
GROUP BY feed_id, snapshot_date, version_no
