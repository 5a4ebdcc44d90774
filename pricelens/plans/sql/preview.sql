-- First ten rows in a stable order.
SELECT row_number() OVER (ORDER BY ticker NULLS FIRST, trade_date NULLS FIRST, open_price NULLS FIRST, close_price NULLS FIRST, volume NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, current_ratio NULLS FIRST, debt_equity_ratio NULLS FIRST, return_on_equity NULLS FIRST, return_on_assets NULLS FIRST, net_profit_margin NULLS FIRST, gross_margin NULLS FIRST)::INT AS row_number, *
FROM daily_prices
ORDER BY ticker NULLS FIRST, trade_date NULLS FIRST, open_price NULLS FIRST, close_price NULLS FIRST, volume NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, current_ratio NULLS FIRST, debt_equity_ratio NULLS FIRST, return_on_equity NULLS FIRST, return_on_assets NULLS FIRST, net_profit_margin NULLS FIRST, gross_margin NULLS FIRST
LIMIT 10
