-- Rows failing at least one of the twelve rules, with the failed labels.
SELECT *, len(failed_rules)::INT AS n_failed FROM (
  SELECT *, list_filter([CASE WHEN NOT coalesce((regexp_full_match(ticker, '[A-Z]+')), false) THEN 'ticker format (^[A-Z]+$)' END, CASE WHEN NOT coalesce((quarter IN (1, 2, 3, 4)), false) THEN 'quarter range [1-4]' END, CASE WHEN NOT coalesce((year BETWEEN 2000 AND 2025), false) THEN 'year range [2000-2025]' END, CASE WHEN NOT coalesce((open_price > 0), false) THEN 'open_price > 0' END, CASE WHEN NOT coalesce((close_price > 0), false) THEN 'close_price > 0' END, CASE WHEN NOT coalesce((volume >= 0), false) THEN 'volume >= 0' END, CASE WHEN NOT coalesce((open_price > 0 AND abs(open_price - close_price) / open_price < 0.5), false) THEN 'Price change < 50%' END, CASE WHEN NOT coalesce((regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), false) THEN 'trade_date format (YYYY-MM-DD)' END, CASE WHEN NOT coalesce((length(ticker) BETWEEN 1 AND 5), false) THEN 'ticker length (1-5 chars)' END, CASE WHEN NOT coalesce((coalesce(NOT (open_price::VARCHAR IN ('nan', '-nan')), true)), false) THEN 'open_price (no NaN)' END, CASE WHEN NOT coalesce((coalesce(NOT (close_price::VARCHAR IN ('nan', '-nan')), true)), false) THEN 'close_price (no NaN)' END, CASE WHEN NOT coalesce((coalesce(NOT (volume::VARCHAR IN ('nan', '-nan')), true)), false) THEN 'volume (no NaN)' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM daily_prices
) WHERE len(failed_rules) > 0
