SELECT *, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY row_pos) AS INT) AS line_no
FROM catalog_entries
