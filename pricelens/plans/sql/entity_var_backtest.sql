-- Days on which a ticker lost more than its own VaR, per calendar year.
SELECT ticker, year(trade_date)::INT AS year, count(*) AS days, count(*) FILTER (WHERE -r > var) AS exceptions,
  count(*) FILTER (WHERE -r > var) / count(*) AS exception_rate
FROM (
  SELECT ticker, trade_date, r, CASE WHEN len(l) >= 252 THEN l[((99 * len(l) + 99) // 100)::INT] END AS var
  FROM (SELECT *, list_sort(list_filter(list(-r) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL)) AS l FROM {entity_daily_returns})
)
WHERE r IS NOT NULL AND var IS NOT NULL
GROUP BY ALL
