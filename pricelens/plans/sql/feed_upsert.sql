-- The panel after merging the feed's latest values.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
    ORDER BY loaded_at DESC, close_price DESC NULLS LAST, open_price DESC NULLS LAST, volume DESC NULLS LAST,
             quarter DESC NULLS LAST, year DESC NULLS LAST, batch_id DESC NULLS LAST) AS r
  FROM price_feed WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
),
latest AS (SELECT ticker, trade_date, open_price, close_price, volume, quarter, year, loaded_at, batch_id FROM ranked WHERE r = 1)
SELECT p.ticker, p.trade_date, p.open_price, p.close_price, p.volume, p.quarter, p.year
FROM daily_prices p WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ticker = p.ticker AND l.trade_date = p.trade_date)
UNION ALL
SELECT ticker, trade_date, open_price, close_price, volume, quarter, year FROM latest
