-- Observed missing, duplicate and history figures against the configured limits.
WITH lim AS (
  SELECT max(CASE WHEN limit_name = 'missingDataPercentage' THEN limit_value END) AS lm,
         max(CASE WHEN limit_name = 'duplicatePercentage' THEN limit_value END) AS ld,
         max(CASE WHEN limit_name = 'minObservationsPerTicker' THEN limit_value END) AS lh
  FROM quality_limits
),
c AS (SELECT count(*) AS t, count_if(ticker IS NOT NULL AND ticker NOT IN ('NULL', 'Null', 'null')) AS p0, count_if(trade_date IS NOT NULL AND trade_date NOT IN ('NULL', 'Null', 'null')) AS p1, count_if(open_price IS NOT NULL) AS p2, count_if(close_price IS NOT NULL) AS p3, count_if(volume IS NOT NULL) AS p4, count_if(quarter IS NOT NULL) AS p5, count_if(year IS NOT NULL) AS p6, count_if(current_ratio IS NOT NULL) AS p7, count_if(debt_equity_ratio IS NOT NULL) AS p8, count_if(return_on_equity IS NOT NULL) AS p9, count_if(return_on_assets IS NOT NULL) AS p10, count_if(net_profit_margin IS NOT NULL) AS p11, count_if(gross_margin IS NOT NULL) AS p12 FROM daily_prices),
miss AS (
  SELECT 'ticker' AS subject, (CASE WHEN t > 0 THEN (((t - p0)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'trade_date' AS subject, (CASE WHEN t > 0 THEN (((t - p1)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'open_price' AS subject, (CASE WHEN t > 0 THEN (((t - p2)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'close_price' AS subject, (CASE WHEN t > 0 THEN (((t - p3)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'volume' AS subject, (CASE WHEN t > 0 THEN (((t - p4)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'quarter' AS subject, (CASE WHEN t > 0 THEN (((t - p5)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'year' AS subject, (CASE WHEN t > 0 THEN (((t - p6)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'current_ratio' AS subject, (CASE WHEN t > 0 THEN (((t - p7)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'debt_equity_ratio' AS subject, (CASE WHEN t > 0 THEN (((t - p8)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'return_on_equity' AS subject, (CASE WHEN t > 0 THEN (((t - p9)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'return_on_assets' AS subject, (CASE WHEN t > 0 THEN (((t - p10)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'net_profit_margin' AS subject, (CASE WHEN t > 0 THEN (((t - p11)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
  UNION ALL SELECT 'gross_margin' AS subject, (CASE WHEN t > 0 THEN (((t - p12)::HUGEINT * 2000000 + t) // (2 * t))::DECIMAL(20,0) / 10000 END::DECIMAL(10,4))::DOUBLE AS observed FROM c
),
keys AS (SELECT count(*) AS n FROM daily_prices GROUP BY ticker, trade_date),
dup AS (SELECT CASE WHEN coalesce(sum(n), 0) > 0 THEN 100.0 * sum(n - 1)::DOUBLE / sum(n)::DOUBLE END AS observed FROM keys),
hist AS (SELECT ticker AS subject, count(trade_date)::DOUBLE AS observed FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT 'missing' AS "check", subject, observed, lim.lm AS "limit", coalesce(observed <= lim.lm, false) AS passed FROM miss, lim
UNION ALL
SELECT 'duplicates', 'ticker + trade_date', observed, lim.ld, coalesce(observed <= lim.ld, false) FROM dup, lim
UNION ALL
SELECT 'history', subject, observed, lim.lh, coalesce(observed >= lim.lh, false) FROM hist, lim
