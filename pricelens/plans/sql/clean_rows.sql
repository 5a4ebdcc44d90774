-- Rows passing all twelve rules.
SELECT * FROM daily_prices WHERE coalesce((regexp_full_match(ticker, '[A-Z]+')), false) AND coalesce((quarter IN (1, 2, 3, 4)), false) AND coalesce((year BETWEEN 2000 AND 2025), false) AND coalesce((open_price > 0), false) AND coalesce((close_price > 0), false) AND coalesce((volume >= 0), false) AND coalesce((open_price > 0 AND abs(open_price - close_price) / open_price < 0.5), false) AND coalesce((regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), false) AND coalesce((length(ticker) BETWEEN 1 AND 5), false) AND coalesce((coalesce(NOT (open_price::VARCHAR IN ('nan', '-nan')), true)), false) AND coalesce((coalesce(NOT (close_price::VARCHAR IN ('nan', '-nan')), true)), false) AND coalesce((coalesce(NOT (volume::VARCHAR IN ('nan', '-nan')), true)), false)
