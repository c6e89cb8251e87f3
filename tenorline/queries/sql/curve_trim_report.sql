-- uses: published_rows, valid_files
SELECT curve_file_id, f.feed_id, f.snapshot_date, count(row_pos) AS n_rows,
    count(*) FILTER (NOT is_complete) AS n_incomplete,
    count(*) FILTER (row_pos <= cut_pos) AS n_kept,
    count(*) FILTER (row_pos <= cut_pos AND NOT is_complete) AS n_holes,
    max(month_rank) FILTER (row_pos = cut_pos) AS last_month_rank
FROM valid_files f LEFT JOIN published_rows USING (curve_file_id)
GROUP BY ALL
