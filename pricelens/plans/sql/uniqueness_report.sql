-- Uniqueness section: distinct (ticker, trade_date) keys seen in two or more rows.
WITH c AS (
  SELECT
    count(*) AS t
  FROM daily_prices
),
keys AS (SELECT ticker, trade_date, count(*) AS n FROM daily_prices GROUP BY ticker, trade_date),
k AS (SELECT coalesce(sum(n), 0)::BIGINT AS kt, count_if(n > 1)::BIGINT AS kf FROM keys),
r AS (
  SELECT 0 AS ord, 'ticker + trade_date' AS logical_attribute, (k.kt - k.kf) AS p, k.kt AS t, 'Uniqueness' AS check_type FROM k
)
SELECT logical_attribute, p::BIGINT AS pass_count, (t - p)::BIGINT AS fail_count, t::BIGINT AS total_count,
  CASE WHEN t > 0 THEN (((p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_pass,
  CASE WHEN t > 0 THEN (((t - p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_fail,
  check_type, DATE '2026-01-02' AS date_checked
FROM r ORDER BY ord
