-- Histogram of the top ticker's simple returns.
WITH top AS (SELECT row_number() OVER (ORDER BY n DESC, ticker)::INT AS rank, ticker, n FROM (SELECT ticker, count(*)::BIGINT AS n FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker) ORDER BY n DESC, ticker LIMIT 1),
daily AS (
  SELECT p.ticker, CASE WHEN regexp_full_match(p.trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.trade_date, '%Y-%m-%d')::DATE END AS trade_date, avg(CASE WHEN (p.close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE p.close_price END) AS close_price
  FROM daily_prices p WHERE p.ticker IN (SELECT ticker FROM top) AND CASE WHEN regexp_full_match(p.trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.trade_date, '%Y-%m-%d')::DATE END IS NOT NULL
  GROUP BY p.ticker, CASE WHEN regexp_full_match(p.trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.trade_date, '%Y-%m-%d')::DATE END
),
er AS (
  SELECT ticker, trade_date, close_price, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM daily
),
entity_returns AS (
  SELECT ticker, trade_date, close_price,
    CASE WHEN prev <> 0 THEN close_price / prev - 1 END AS simple_return,
    CASE WHEN prev <> 0 AND close_price / prev > 0 THEN ln(close_price / prev) END AS log_return
  FROM er
),
vals AS (SELECT simple_return AS v FROM entity_returns WHERE simple_return IS NOT NULL AND NOT (simple_return::VARCHAR IN ('nan', '-nan'))),
rng0 AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM vals),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0 WHERE n > 0),
cnt AS (SELECT least(100, floor((v - lo) / (hi - lo) * 100)::INT + 1) AS bin, count(*) AS c FROM vals, rng GROUP BY 1),
grid AS (SELECT b::INT AS bin, lo, hi FROM rng, range(1, 100 + 1) t(b))
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 100 AS lower, lo + g.bin * (hi - lo) / 100 AS upper, coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN cnt c ON g.bin = c.bin
