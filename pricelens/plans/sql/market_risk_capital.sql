-- Capital charge per day: the larger of the day's figure and the multiplier times its 60-day mean.
WITH filled AS (
  SELECT *, last_value(SVaR10Day99Rolling IGNORE NULLS) OVER (ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS svar
  FROM {var_svar_all_dates}
),
counted AS (
  SELECT trade_date, VaR10Day99Rolling AS var, svar, row_number() OVER (ORDER BY trade_date) AS n,
    count(*) FILTER (WHERE -PortfolioLogReturn > VaR1Day99Rolling) OVER (ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS exceptions,
    avg(VaR10Day99Rolling) OVER (ORDER BY trade_date ROWS 59 PRECEDING) AS var_mean,
    avg(svar) OVER (ORDER BY trade_date ROWS 59 PRECEDING) AS svar_mean,
    count(svar) OVER (ORDER BY trade_date ROWS 59 PRECEDING) AS svars
  FROM filled
),
rated AS (
  SELECT *, (3 + CASE WHEN exceptions <= 4 THEN 0 WHEN exceptions >= 10 THEN 1 ELSE [0.40, 0.50, 0.65, 0.75, 0.85][exceptions - 4] END)::DOUBLE AS multiplier
  FROM counted WHERE n > 250 AND svars = 60
)
SELECT trade_date, exceptions, multiplier, greatest(var, multiplier * var_mean) AS var_charge, greatest(svar, multiplier * svar_mean) AS svar_charge,
  greatest(var, multiplier * var_mean) + greatest(svar, multiplier * svar_mean) AS capital
FROM rated
