-- uses: snapshot_cells, latest_versions
SELECT feed_id, snapshot_date, metric_id, month_rank, version_no,
    CAST(row_number() OVER (PARTITION BY feed_id, snapshot_date, metric_id ORDER BY month_rank)
         AS INT) AS nearby,
    CAST(date_diff('month', snapshot_date, make_date(month_rank // 100, month_rank % 100, 1))
         AS INT) AS months_out,
    price, collected_date, updated_date
FROM snapshot_cells JOIN latest_versions USING (feed_id, snapshot_date, version_no)
