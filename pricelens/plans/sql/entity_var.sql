-- VaR and SVaR per ticker and date for the stress years.
WITH daily AS (
  SELECT ticker, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS trade_date, avg(close_price) AS close_price
  FROM daily_prices
  WHERE ticker IS NOT NULL AND close_price IS NOT NULL AND NOT (close_price::VARCHAR IN ('nan', '-nan')) AND CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END IS NOT NULL
  GROUP BY ticker, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END
),
r0 AS (
  SELECT ticker, trade_date,
    CASE WHEN lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) <> 0
         THEN close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) END AS ratio,
    row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn
  FROM daily
),
r AS (SELECT ticker, trade_date, CASE WHEN ratio > 0 THEN ln(ratio) END AS r, year(trade_date) IN (2008, 2020) AS stressed FROM r0 WHERE rn > 1),
a AS (
  SELECT *, list_filter(list(-r) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL) AS l
  FROM r
),
s AS (
  SELECT ticker, trade_date, list_filter(list(-r) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL) AS l
  FROM r WHERE stressed
),
j AS (
  SELECT a.ticker, a.trade_date,
    CASE WHEN len(a.l) >= 252 THEN list_sort(a.l)[((99 * len(a.l) + 99) // 100)::INT] END AS v,
    CASE WHEN len(s.l) >= 20 THEN list_sort(s.l)[((99 * len(s.l) + 99) // 100)::INT] END AS sv
  FROM a LEFT JOIN s ON a.ticker = s.ticker AND a.trade_date = s.trade_date
  WHERE a.stressed
)
SELECT ticker, trade_date, v AS VaR1Day99Rolling, sqrt(10) * v AS VaR10Day99Rolling,
  sv AS SVaR1Day99Rolling, sqrt(10) * sv AS SVaR10Day99Rolling
FROM j WHERE v IS NOT NULL
