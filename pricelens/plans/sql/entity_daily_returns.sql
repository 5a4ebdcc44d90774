-- Log return of each ticker's mean valid close per date, from its second date on.
SELECT ticker, trade_date, CASE WHEN previous <> 0 AND close_price / previous > 0 THEN ln(close_price / previous) END AS r
FROM (
  SELECT *, lag(close_price) OVER w AS previous, row_number() OVER w AS n
  FROM (SELECT ticker, trade_date, avg(close_price) AS close_price FROM {dated_prices} WHERE close_price IS NOT NULL GROUP BY ALL)
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
WHERE n > 1
