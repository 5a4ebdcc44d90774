-- Every ticker's part in the portfolio return of days that lost more than their VaR.
WITH r AS (SELECT * FROM {log_returns} WHERE LogReturn IS NOT NULL),
days AS (SELECT trade_date, count(*) AS n FROM r GROUP BY ALL)
SELECT r.trade_date, r.ticker, sum(r.LogReturn) / any_value(days.n) AS contribution, v.PortfolioLogReturn, v.VaR1Day99Rolling
FROM r JOIN days USING (trade_date) JOIN {var_svar_all_dates} v USING (trade_date)
WHERE -v.PortfolioLogReturn > v.VaR1Day99Rolling
GROUP BY r.trade_date, r.ticker, v.PortfolioLogReturn, v.VaR1Day99Rolling
