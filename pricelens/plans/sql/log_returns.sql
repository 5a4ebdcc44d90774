-- Per ticker log returns from consecutive closes.
WITH rows AS (
  SELECT ticker, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS trade_date,
    CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END AS close_price,
    open_price, quarter, year
  FROM daily_prices
),
lr AS (
  SELECT ticker, trade_date, close_price, quarter, year,
    lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date, close_price NULLS FIRST, open_price NULLS FIRST,
                           quarter NULLS FIRST, year NULLS FIRST) AS PrevClose
  FROM rows WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
),
log_returns AS (
  SELECT ticker, trade_date, close_price, quarter, year, PrevClose,
    CASE WHEN PrevClose <> 0 AND close_price / PrevClose > 0 THEN ln(close_price / PrevClose) END AS LogReturn
  FROM lr WHERE PrevClose IS NOT NULL
)
SELECT * FROM log_returns
