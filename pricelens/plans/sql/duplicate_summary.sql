-- Rows repeating an earlier (ticker, trade_date) key.
WITH k AS (SELECT count(*) AS n FROM daily_prices GROUP BY ticker, trade_date)
SELECT coalesce(sum(n), 0)::BIGINT AS rows, coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows,
  CASE WHEN sum(n) > 0 THEN 100.0 * sum(n - 1)::DOUBLE / sum(n)::DOUBLE END AS duplicate_pct
FROM k
