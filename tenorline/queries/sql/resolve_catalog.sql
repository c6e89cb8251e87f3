SELECT feed_id, metric_id, last(href ORDER BY row_pos) AS href, min(row_pos) AS first_pos,
    count(*) AS n_lines, count(DISTINCT href) AS n_hrefs
FROM catalog_entries
WHERE metric_id IS NOT NULL
GROUP BY feed_id, metric_id
