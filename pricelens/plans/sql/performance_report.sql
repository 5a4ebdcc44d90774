-- Return, volatility and worst drawdown per ticker and year with at least two returns.
WITH daily AS (
  SELECT ticker, trade_date, year(trade_date)::INT AS year, avg(close_price) AS close FROM {dated_prices}
  WHERE close_price > 0 AND close_price < 'infinity'::DOUBLE GROUP BY ALL
),
rated AS (
  SELECT *, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS r,
    1 - close / max(close) OVER (PARTITION BY ticker, year ORDER BY trade_date) AS drawdown
  FROM daily
)
SELECT ticker, year, count(r) AS returns, 252 * avg(r) AS annual_return, sqrt(252) * stddev_samp(r) AS annual_volatility,
  CASE WHEN min(r) < max(r) THEN 252 * avg(r) / (sqrt(252) * stddev_samp(r)) END AS return_to_risk, max(drawdown) AS max_drawdown
FROM rated GROUP BY ticker, year HAVING count(r) >= 2
