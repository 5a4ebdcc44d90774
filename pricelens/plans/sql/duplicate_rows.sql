-- Rows whose key occurs more than once.
SELECT p.*, k.n::BIGINT AS key_rows
FROM daily_prices p JOIN (SELECT ticker, trade_date, count(*) AS n FROM daily_prices GROUP BY ticker, trade_date HAVING count(*) > 1) k
  ON p.ticker IS NOT DISTINCT FROM k.ticker AND p.trade_date IS NOT DISTINCT FROM k.trade_date
