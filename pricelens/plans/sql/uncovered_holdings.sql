-- Holdings with a close on fewer than 250 dates.
SELECT portfolio_id, h.ticker, coalesce(n, 0) AS observations, CASE WHEN n IS NULL THEN 'no_prices' ELSE 'short_history' END AS reason, weight / total AS weight_share
FROM {portfolio_holdings} h
LEFT JOIN (SELECT ticker, count(DISTINCT trade_date) AS n FROM {dated_prices} WHERE close_price IS NOT NULL GROUP BY ticker) d ON h.ticker = d.ticker
WHERE coalesce(n, 0) < 250
