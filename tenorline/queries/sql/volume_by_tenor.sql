-- uses: settle_history
WITH volumes AS (
    SELECT feed_id, metric_id, CAST(strftime(snapshot_date, '%Y%m') AS INT) AS trade_month, nearby,
        try_cast(replace(volume, ',', '') AS BIGINT) AS lots
    FROM settle_history
    JOIN snapshot_cells USING (feed_id, snapshot_date, version_no, metric_id, month_rank)
    WHERE regexp_full_match(trim(volume, ' '), '\d+|\d{1,3}(,\d{3})+')
        AND length(regexp_replace(volume, '\D', '', 'g')) <= 12
), totals AS (
    SELECT feed_id, metric_id, trade_month, nearby, count(*) AS n_days,
        count(*) FILTER (lots > 0) AS n_traded_days, CAST(sum(lots) AS BIGINT) AS total_volume
    FROM volumes
    GROUP BY ALL
)
SELECT *,
    total_volume / nullif(sum(total_volume) OVER (PARTITION BY feed_id, metric_id, trade_month), 0)
        AS volume_share
FROM totals
