-- Report for the twelve preset rules, validity then conformity.
WITH c AS (
  SELECT
    count(*) AS t,
    count_if(coalesce((regexp_full_match(ticker, '[A-Z]+')), false)) AS p0,
    count_if(coalesce((quarter IN (1, 2, 3, 4)), false)) AS p1,
    count_if(coalesce((year BETWEEN 2000 AND 2025), false)) AS p2,
    count_if(coalesce((open_price > 0), false)) AS p3,
    count_if(coalesce((close_price > 0), false)) AS p4,
    count_if(coalesce((volume >= 0), false)) AS p5,
    count_if(coalesce((open_price > 0 AND abs(open_price - close_price) / open_price < 0.5), false)) AS p6,
    count_if(coalesce((regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), false)) AS p7,
    count_if(coalesce((length(ticker) BETWEEN 1 AND 5), false)) AS p8,
    count_if(coalesce((coalesce(NOT (open_price::VARCHAR IN ('nan', '-nan')), true)), false)) AS p9,
    count_if(coalesce((coalesce(NOT (close_price::VARCHAR IN ('nan', '-nan')), true)), false)) AS p10,
    count_if(coalesce((coalesce(NOT (volume::VARCHAR IN ('nan', '-nan')), true)), false)) AS p11
  FROM daily_prices
),
r AS (
  SELECT 0 AS ord, 'ticker format (^[A-Z]+$)' AS logical_attribute, c.p0 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 1 AS ord, 'quarter range [1-4]' AS logical_attribute, c.p1 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 2 AS ord, 'year range [2000-2025]' AS logical_attribute, c.p2 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 3 AS ord, 'open_price > 0' AS logical_attribute, c.p3 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 4 AS ord, 'close_price > 0' AS logical_attribute, c.p4 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 5 AS ord, 'volume >= 0' AS logical_attribute, c.p5 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 6 AS ord, 'Price change < 50%' AS logical_attribute, c.p6 AS p, c.t AS t, 'Validity' AS check_type FROM c
  UNION ALL
  SELECT 7 AS ord, 'trade_date format (YYYY-MM-DD)' AS logical_attribute, c.p7 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 8 AS ord, 'ticker length (1-5 chars)' AS logical_attribute, c.p8 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 9 AS ord, 'open_price (no NaN)' AS logical_attribute, c.p9 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 10 AS ord, 'close_price (no NaN)' AS logical_attribute, c.p10 AS p, c.t AS t, 'Conformity' AS check_type FROM c
  UNION ALL
  SELECT 11 AS ord, 'volume (no NaN)' AS logical_attribute, c.p11 AS p, c.t AS t, 'Conformity' AS check_type FROM c
)
SELECT logical_attribute, p::BIGINT AS pass_count, (t - p)::BIGINT AS fail_count, t::BIGINT AS total_count,
  CASE WHEN t > 0 THEN (((p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_pass,
  CASE WHEN t > 0 THEN (((t - p)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4) AS percentage_fail,
  check_type, DATE '2026-01-02' AS date_checked
FROM r ORDER BY ord
