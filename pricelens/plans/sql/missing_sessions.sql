-- Runs of sessions that a ticker skipped between two of its dates.
WITH d AS (SELECT DISTINCT ticker, trade_date FROM {dated_prices}),
gaps AS (SELECT ticker, trade_date AS last_date, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date FROM d),
sessions AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM d))
SELECT ticker, last_date, next_date, b.n - a.n - 1 AS sessions_missed
FROM gaps JOIN sessions a ON a.trade_date = last_date JOIN sessions b ON b.trade_date = next_date
WHERE b.n - a.n > 1
