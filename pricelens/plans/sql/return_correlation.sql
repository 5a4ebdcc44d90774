-- Pearson correlation of log returns between the top tickers.
WITH top AS (SELECT row_number() OVER (ORDER BY n DESC, ticker)::INT AS rank, ticker, n FROM (SELECT ticker, count(*)::BIGINT AS n FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker) ORDER BY n DESC, ticker LIMIT 10),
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
pairs AS (
  SELECT x.ticker AS a, y.ticker AS b, x.log_return AS xr, y.log_return AS yr
  FROM entity_returns x JOIN entity_returns y ON x.trade_date = y.trade_date
),
stats AS (
  SELECT a, b, count_if(xr IS NOT NULL AND yr IS NOT NULL)::BIGINT AS n,
    CASE WHEN a = b AND count_if(xr IS NOT NULL AND yr IS NOT NULL) >= 2
   AND min(CASE WHEN yr IS NOT NULL THEN xr END) < max(CASE WHEN yr IS NOT NULL THEN xr END)
   AND min(CASE WHEN xr IS NOT NULL THEN yr END) < max(CASE WHEN xr IS NOT NULL THEN yr END) THEN 1.0 ELSE CASE WHEN count_if(xr IS NOT NULL AND yr IS NOT NULL) >= 2
   AND min(CASE WHEN yr IS NOT NULL THEN xr END) < max(CASE WHEN yr IS NOT NULL THEN xr END)
   AND min(CASE WHEN xr IS NOT NULL THEN yr END) < max(CASE WHEN xr IS NOT NULL THEN yr END) THEN corr(xr, yr) END END AS corr
  FROM pairs GROUP BY a, b
)
SELECT ta.ticker AS a, tb.ticker AS b, coalesce(s.n, 0)::BIGINT AS n, s.corr
FROM top ta CROSS JOIN top tb LEFT JOIN stats s ON s.a = ta.ticker AND s.b = tb.ticker
