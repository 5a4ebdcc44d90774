-- Completeness section: present values per panel column.
WITH c AS (
  SELECT
    count(*) AS t,
    count_if(ticker IS NOT NULL AND ticker NOT IN ('NULL', 'Null', 'null')) AS p0,
    count_if(trade_date IS NOT NULL AND trade_date NOT IN ('NULL', 'Null', 'null')) AS p1,
    count_if(open_price IS NOT NULL) AS p2,
    count_if(close_price IS NOT NULL) AS p3,
    count_if(volume IS NOT NULL) AS p4,
    count_if(quarter IS NOT NULL) AS p5,
    count_if(year IS NOT NULL) AS p6,
    count_if(current_ratio IS NOT NULL) AS p7,
    count_if(debt_equity_ratio IS NOT NULL) AS p8,
    count_if(return_on_equity IS NOT NULL) AS p9,
    count_if(return_on_assets IS NOT NULL) AS p10,
    count_if(net_profit_margin IS NOT NULL) AS p11,
    count_if(gross_margin IS NOT NULL) AS p12
  FROM daily_prices
),
r AS (
  SELECT 0 AS ord, 'ticker' AS logical_attribute, c.p0 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 1 AS ord, 'trade_date' AS logical_attribute, c.p1 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 2 AS ord, 'open_price' AS logical_attribute, c.p2 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 3 AS ord, 'close_price' AS logical_attribute, c.p3 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 4 AS ord, 'volume' AS logical_attribute, c.p4 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 5 AS ord, 'quarter' AS logical_attribute, c.p5 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 6 AS ord, 'year' AS logical_attribute, c.p6 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 7 AS ord, 'current_ratio' AS logical_attribute, c.p7 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 8 AS ord, 'debt_equity_ratio' AS logical_attribute, c.p8 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 9 AS ord, 'return_on_equity' AS logical_attribute, c.p9 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 10 AS ord, 'return_on_assets' AS logical_attribute, c.p10 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 11 AS ord, 'net_profit_margin' AS logical_attribute, c.p11 AS p, c.t AS t, 'Completeness' AS check_type FROM c
  UNION ALL
  SELECT 12 AS ord, 'gross_margin' AS logical_attribute, c.p12 AS p, c.t AS t, 'Completeness' AS check_type FROM c
)
SELECT logical_attribute, p::BIGINT AS pass_count, (t - p)::BIGINT AS fail_count, t::BIGINT AS total_count,
  CASE WHEN t > 0 THEN (((p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_pass,
  CASE WHEN t > 0 THEN (((t - p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_fail,
  check_type, DATE '2026-01-02' AS date_checked
FROM r ORDER BY ord
