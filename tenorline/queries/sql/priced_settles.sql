-- uses: settle_history
SELECT *, month_rank // 100 * 12 + month_rank % 100 - 1 AS month_no
FROM settle_history
WHERE price IS NOT NULL
