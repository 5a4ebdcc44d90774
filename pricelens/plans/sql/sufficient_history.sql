-- Tickers with at least 250 dated rows.
SELECT ticker, count(trade_date)::BIGINT AS n_dates FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(trade_date) >= 250
