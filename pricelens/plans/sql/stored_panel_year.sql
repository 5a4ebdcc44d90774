-- Ticker, date and close of the stored 2020 rows.
SELECT ticker, trade_date, CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END AS close_price
FROM daily_prices WHERE year = 2020
