-- VaR and SVaR of the panel after removing failing rows and collapsing repeated keys.
WITH clean AS (
  SELECT ticker, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS trade_date, avg(close_price) AS close_price, min(open_price) AS open_price,
    min((year, quarter)) AS yq
  FROM daily_prices WHERE coalesce((regexp_full_match(ticker, '[A-Z]+')), false) AND coalesce((quarter IN (1, 2, 3, 4)), false) AND coalesce((year BETWEEN 2000 AND 2025), false) AND coalesce((open_price > 0), false) AND coalesce((close_price > 0), false) AND coalesce((volume >= 0), false) AND coalesce((open_price > 0 AND abs(open_price - close_price) / open_price < 0.5), false) AND coalesce((regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), false) AND coalesce((length(ticker) BETWEEN 1 AND 5), false) AND coalesce((coalesce(NOT (open_price::VARCHAR IN ('nan', '-nan')), true)), false) AND coalesce((coalesce(NOT (close_price::VARCHAR IN ('nan', '-nan')), true)), false) AND coalesce((coalesce(NOT (volume::VARCHAR IN ('nan', '-nan')), true)), false) AND CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END IS NOT NULL
  GROUP BY ticker, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END
),
log_returns AS (
  SELECT ticker, trade_date, yq, ln(close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date)) AS LogReturn,
    row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn
  FROM clean
),
portfolio AS (SELECT trade_date, avg(LogReturn) AS PortfolioLogReturn FROM log_returns WHERE rn > 1 GROUP BY trade_date),
labels AS (SELECT trade_date, min(yq) AS yq FROM clean GROUP BY trade_date),
series AS (
  SELECT p.trade_date, l.yq[2] AS quarter, l.yq[1] AS year, p.PortfolioLogReturn
  FROM portfolio p LEFT JOIN labels l ON p.trade_date = l.trade_date
),
var_w AS (
  SELECT *,
    list_filter(list(-PortfolioLogReturn) OVER (ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL) AS l
  FROM series
),
var AS (
  SELECT trade_date, quarter, year, PortfolioLogReturn,
    CASE WHEN len(l) >= 252 THEN list_sort(l)[((99 * len(l) + 99) // 100)::INT] END AS q
  FROM var_w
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
),
combined AS (
  SELECT v.trade_date, v.quarter, v.year, v.PortfolioLogReturn,
    v.q AS VaR1Day99Rolling, sqrt(10) * v.q AS VaR10Day99Rolling,
    s.q AS SVaR1Day99Rolling, sqrt(10) * s.q AS SVaR10Day99Rolling
  FROM var v LEFT JOIN svar s ON v.trade_date = s.trade_date
  WHERE v.q IS NOT NULL
)
SELECT * FROM combined WHERE year IN (2008, 2020)
