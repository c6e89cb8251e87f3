WITH headers AS (
    SELECT *, list_transform(col_names, lambda name: coalesce(name, '')) AS header,
        (SELECT list(col_name ORDER BY col_pos) FROM template_columns) AS expected
    FROM curve_files
)
SELECT curve_file_id, feed_id, file_name,
    CASE WHEN header IS NOT NULL THEN md5(coalesce(array_to_string(header, '~'), '')) END
        AS fingerprint,
    CASE WHEN NOT contains(file_name, '.xlsx') OR contains(lower(file_name), 'combined')
             THEN 'skipped'
         WHEN header IS NULL THEN 'unreadable'
         WHEN header = expected THEN 'valid'
         ELSE 'rejected' END AS status,
    CASE WHEN header IS NOT NULL
         THEN list_sort(list_filter(expected, lambda name: NOT list_contains(header, name)))
    END AS missing_names,
    list_sort(list_distinct(list_filter(header, lambda name: NOT list_contains(expected, name))))
        AS extra_names
FROM headers
