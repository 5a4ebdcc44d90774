-- The ten tickers with the most rows.
WITH top AS (SELECT row_number() OVER (ORDER BY n DESC, ticker)::INT AS rank, ticker, n FROM (SELECT ticker, count(*)::BIGINT AS n FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker) ORDER BY n DESC, ticker LIMIT 10)
SELECT * FROM top
