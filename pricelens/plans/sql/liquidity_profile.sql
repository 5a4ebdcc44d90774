-- Traded value, days without trading and price impact per ticker and year.
WITH daily AS (
  SELECT ticker, trade_date, avg(close_price) AS close, avg(volume) AS volume FROM {dated_prices}
  WHERE close_price > 0 AND close_price < 'infinity'::DOUBLE AND volume >= 0 AND volume < 'infinity'::DOUBLE GROUP BY ALL
),
moved AS (SELECT *, abs(close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) AS change FROM daily)
SELECT ticker, year(trade_date)::INT AS year, count(*) AS days, count(*) FILTER (WHERE volume = 0) AS zero_volume_days,
  avg(close * volume) AS avg_traded_value, avg(change / (close * volume)) FILTER (WHERE volume > 0) AS price_impact
FROM moved GROUP BY ALL
