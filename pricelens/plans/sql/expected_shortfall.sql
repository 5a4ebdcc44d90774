-- Mean loss ranked after VaR and SVaR, for every date with a VaR.
WITH series AS (SELECT * FROM {portfolio_calendar}),
v AS (SELECT trade_date, list_sort(list_filter(list(-PortfolioLogReturn) OVER (ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL)) AS l FROM series),
s AS (SELECT trade_date, list_sort(list_filter(list(-PortfolioLogReturn) OVER (ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL)) AS l FROM series WHERE year IN (2008, 2020)),
rated AS (
  SELECT v.trade_date, v.l[((99 * len(v.l) + 99) // 100)::INT] AS var, list_avg(v.l[((99 * len(v.l) + 99) // 100)::INT + 1:]) AS es,
    CASE WHEN len(s.l) >= 20 THEN s.l[((99 * len(s.l) + 99) // 100)::INT] END AS svar,
    CASE WHEN len(s.l) >= 20 THEN coalesce(list_avg(s.l[((99 * len(s.l) + 99) // 100)::INT + 1:]), s.l[((99 * len(s.l) + 99) // 100)::INT]) END AS ses
  FROM v LEFT JOIN s USING (trade_date) WHERE len(v.l) >= 252
)
SELECT trade_date, var AS VaR1Day99Rolling, es AS ES1Day99Rolling, sqrt(10) * es AS ES10Day99Rolling,
  svar AS SVaR1Day99Rolling, ses AS SES1Day99Rolling, sqrt(10) * ses AS SES10Day99Rolling
FROM rated
