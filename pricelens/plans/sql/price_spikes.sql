-- Closes at least half off the median of the ticker's closes on the date and its nearest dates.
WITH p AS (SELECT * FROM {dated_prices} WHERE close_price > 0 AND close_price < 'infinity'::DOUBLE),
d AS (
  SELECT ticker, trade_date, lag(trade_date) OVER w AS previous, lead(trade_date) OVER w AS following
  FROM (SELECT DISTINCT ticker, trade_date FROM p) WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
near AS (SELECT ticker, trade_date, unnest([trade_date, previous, following]) AS other FROM d),
usual AS (
  SELECT near.ticker, near.trade_date, median(p.close_price) AS usual_close
  FROM near JOIN p ON p.ticker = near.ticker AND p.trade_date = near.other GROUP BY ALL
)
SELECT ticker, trade_date, close_price, usual_close, close_price / usual_close - 1 AS deviation
FROM p JOIN usual USING (ticker, trade_date)
WHERE abs(close_price / usual_close - 1) >= 0.5
