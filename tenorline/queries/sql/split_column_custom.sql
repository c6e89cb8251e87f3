SELECT DISTINCT feed_id, snapshot_date, version_no, row_pos, metric_id,
    CASE WHEN len(sides) = 2 THEN nullif(trim(sides[1], ' '), '') END AS high_limit,
    CASE WHEN len(sides) = 2 THEN nullif(trim(sides[2], ' '), '') END AS low_limit
FROM (SELECT *, split(hi_low_limit, '/') AS sides FROM quote_rows)
WHERE metric_id IS NOT NULL
