-- Consolidated quality report: completeness, uniqueness, validity, conformity.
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
    count_if(gross_margin IS NOT NULL) AS p12,
    count_if(coalesce((regexp_full_match(ticker, '[A-Z]+')), false)) AS p13,
    count_if(coalesce((quarter IN (1, 2, 3, 4)), false)) AS p14,
    count_if(coalesce((year BETWEEN 2000 AND 2025), false)) AS p15,
    count_if(coalesce((open_price > 0), false)) AS p16,
    count_if(coalesce((close_price > 0), false)) AS p17,
    count_if(coalesce((volume >= 0), false)) AS p18,
    count_if(coalesce((open_price > 0 AND abs(open_price - close_price) / open_price < 0.5), false)) AS p19,
    count_if(coalesce((regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), false)) AS p20,
    count_if(coalesce((length(ticker) BETWEEN 1 AND 5), false)) AS p21,
    count_if(coalesce((coalesce(NOT (open_price::VARCHAR IN ('nan', '-nan')), true)), false)) AS p22,
    count_if(coalesce((coalesce(NOT (close_price::VARCHAR IN ('nan', '-nan')), true)), false)) AS p23,
    count_if(coalesce((coalesce(NOT (volume::VARCHAR IN ('nan', '-nan')), true)), false)) AS p24
  FROM daily_prices
),
keys AS (SELECT ticker, trade_date, count(*) AS n FROM daily_prices GROUP BY ticker, trade_date),
k AS (SELECT coalesce(sum(n), 0)::BIGINT AS kt, count_if(n > 1)::BIGINT AS kf FROM keys),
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
  UNION ALL
  SELECT 13 AS ord, 'ticker + trade_date' AS logical_attribute, (k.kt - k.kf) AS p, k.kt AS t, 'Uniqueness' AS check_type FROM k
  UNION ALL
  SELECT 14 AS ord, 'ticker format (^[A-Z]+$)' AS logical_attribute, c.p13 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 15 AS ord, 'quarter range [1-4]' AS logical_attribute, c.p14 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 16 AS ord, 'year range [2000-2025]' AS logical_attribute, c.p15 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 17 AS ord, 'open_price > 0' AS logical_attribute, c.p16 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 18 AS ord, 'close_price > 0' AS logical_attribute, c.p17 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 19 AS ord, 'volume >= 0' AS logical_attribute, c.p18 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 20 AS ord, 'Price change < 50%' AS logical_attribute, c.p19 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 21 AS ord, 'trade_date format (YYYY-MM-DD)' AS logical_attribute, c.p20 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 22 AS ord, 'ticker length (1-5 chars)' AS logical_attribute, c.p21 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 23 AS ord, 'open_price (no NaN)' AS logical_attribute, c.p22 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 24 AS ord, 'close_price (no NaN)' AS logical_attribute, c.p23 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 25 AS ord, 'volume (no NaN)' AS logical_attribute, c.p24 AS p, c.t AS t, 'Conformity' AS check_type FROM c
)
SELECT logical_attribute, p::BIGINT AS pass_count, (t - p)::BIGINT AS fail_count, t::BIGINT AS total_count,
  CASE WHEN t > 0 THEN (((p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_pass,
  CASE WHEN t > 0 THEN (((t - p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_fail,
  check_type, DATE '2026-01-02' AS date_checked
FROM r ORDER BY ord
