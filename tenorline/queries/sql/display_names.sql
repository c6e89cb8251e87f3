WITH products AS (
    SELECT feed_id, metric_id,
        CASE upper(metric_id)
            WHEN 'BRENT' THEN 'Brent'
            WHEN 'GASOLINE-RBOB' THEN 'Gasoline-RBOB'
            WHEN 'NYH ULSD-HEATING OIL' THEN 'NYH ULSD-Heating Oil'
            WHEN 'USGC-HSFO' THEN 'USGC-HSFO (/bbl)'
            ELSE upper(replace(metric_id, 'ß', 'ss')) END AS display_name,
        count(DISTINCT (snapshot_date, version_no)) AS n_snapshots
    FROM quote_rows
    WHERE metric_id IS NOT NULL
    GROUP BY feed_id, metric_id
)
SELECT feed_id, metric_id, display_name,
    display_name IN (SELECT col_name FROM template_columns) AS in_template,
    count(*) OVER (PARTITION BY feed_id, display_name) > 1 AS is_ambiguous,
    n_snapshots
FROM products
