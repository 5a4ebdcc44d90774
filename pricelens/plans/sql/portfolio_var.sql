-- VaR and SVaR of every portfolio on its return dates in the stress years.
WITH series AS (
  SELECT portfolio_id, trade_date, sum(weight * r) / sum(weight) AS ret, sum(weight) / any_value(total) AS weight_covered
  FROM {portfolio_holdings} h JOIN {entity_daily_returns} e ON h.ticker = e.ticker
  WHERE r IS NOT NULL GROUP BY ALL
),
v AS (SELECT *, list_sort(list_filter(list(-ret) OVER (PARTITION BY portfolio_id ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL)) AS l FROM series),
s AS (SELECT portfolio_id, trade_date, list_sort(list_filter(list(-ret) OVER (PARTITION BY portfolio_id ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL)) AS l FROM series WHERE year(trade_date) IN (2008, 2020)),
rated AS (
  SELECT v.portfolio_id, v.trade_date, ret, weight_covered, v.l[((99 * len(v.l) + 99) // 100)::INT] AS var, CASE WHEN len(s.l) >= 20 THEN s.l[((99 * len(s.l) + 99) // 100)::INT] END AS svar
  FROM v JOIN s ON v.portfolio_id IS NOT DISTINCT FROM s.portfolio_id AND v.trade_date = s.trade_date WHERE len(v.l) >= 252
)
SELECT portfolio_id, trade_date, ret AS PortfolioLogReturn, weight_covered, var AS VaR1Day99Rolling, sqrt(10) * var AS VaR10Day99Rolling,
  svar AS SVaR1Day99Rolling, sqrt(10) * svar AS SVaR10Day99Rolling
FROM rated
