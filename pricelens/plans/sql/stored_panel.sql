-- The panel as stored by a database that keeps NaN as NULL.
SELECT ticker, trade_date, CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END AS open_price, CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END AS close_price, CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END AS volume, quarter, year, CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END AS current_ratio, CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END AS debt_equity_ratio, CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END AS return_on_equity, CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END AS return_on_assets, CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END AS net_profit_margin, CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END AS gross_margin
FROM daily_prices
