-- uses: delivered_headers
WITH pairs AS (
    SELECT *, lag(file_id) OVER by_time AS prev_file_id, lag(header) OVER by_time AS prev_header
    FROM delivered_headers
    WINDOW by_time AS (PARTITION BY feed_id ORDER BY modified_at, file_id)
)
SELECT file_id, feed_id, prev_file_id,
    list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(prev_header, x))))
        AS added,
    list_sort(list_distinct(list_filter(prev_header, lambda x: NOT list_contains(header, x))))
        AS removed,
    list_filter(header, lambda x, n: list_position(header, x) = n AND list_contains(prev_header, x))
        != list_filter(prev_header,
                       lambda x, n: list_position(prev_header, x) = n AND list_contains(header, x))
        AS is_reordered
FROM pairs
WHERE header != prev_header
