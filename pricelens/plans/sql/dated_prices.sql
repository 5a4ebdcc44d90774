-- Price rows with a ticker and a real ISO date; NaN becomes NULL.
SELECT * FROM (
  SELECT ticker, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS trade_date,
    CASE WHEN close_price::VARCHAR NOT IN ('nan', '-nan') THEN close_price END AS close_price,
    CASE WHEN volume::VARCHAR NOT IN ('nan', '-nan') THEN volume END AS volume
  FROM daily_prices
)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
