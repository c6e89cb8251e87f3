-- uses: snapshot_cells, latest_versions
WITH numbers AS (
    SELECT *, list_transform(
        [last_price, price_change] || coalesce(split(hi_low_limit, '/'), []),
        lambda text: CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                          THEN try_cast(text AS DOUBLE) END) AS value
    FROM snapshot_cells JOIN latest_versions USING (feed_id, snapshot_date, version_no)
), witnesses AS (
    SELECT *, 'last_trade' AS witness, value[1] - value[2] AS implied FROM numbers
    UNION ALL
    SELECT *, 'limits', (value[3] + value[4]) / 2 FROM numbers WHERE len(value) = 4
)
SELECT feed_id, metric_id, month_rank, snapshot_date, price,
    arg_min(implied, witness) AS implied_price,
    if(count(*) = 2, 'both', min(witness)) AS evidence
FROM witnesses
WHERE abs(price - implied) > 0.01 * abs(implied)
GROUP BY feed_id, metric_id, month_rank, snapshot_date, price
