-- Rolling stressed VaR over the previous 252 stress-year returns, at least 20.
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
),
portfolio AS (SELECT trade_date, avg(LogReturn) AS PortfolioLogReturn FROM log_returns GROUP BY trade_date),
labels AS (
  SELECT td AS trade_date, min((year, quarter)) AS yq FROM (
    SELECT CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS td, year, quarter FROM daily_prices
  ) WHERE td IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL GROUP BY td
),
series AS (
  SELECT p.trade_date, l.yq[2] AS quarter, l.yq[1] AS year, p.PortfolioLogReturn
  FROM portfolio p LEFT JOIN labels l ON p.trade_date = l.trade_date
),
svar_w AS (
  SELECT *,
    list_filter(list(-PortfolioLogReturn) OVER (ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL) AS l
  FROM (SELECT * FROM series WHERE year IN (2008, 2020))
),
svar AS (
  SELECT trade_date, quarter, year, PortfolioLogReturn,
    CASE WHEN len(l) >= 20 THEN list_sort(l)[((99 * len(l) + 99) // 100)::INT] END AS q
  FROM svar_w
)
SELECT trade_date, quarter, year, PortfolioLogReturn, q AS SVaR1Day99Rolling, sqrt(10) * q AS SVaR10Day99Rolling
FROM svar WHERE q IS NOT NULL
