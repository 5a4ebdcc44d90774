-- Portfolio return and VaR before and after the feed is merged, from its first trade date on.
WITH merged AS (SELECT * FROM {feed_upsert}),
new AS (SELECT * FROM (WITH daily_prices AS (SELECT * FROM merged) SELECT * FROM {var_svar_all_dates})),
old AS (SELECT * FROM {var_svar_all_dates})
SELECT trade_date, old.PortfolioLogReturn AS old_return, new.PortfolioLogReturn AS new_return, old.VaR1Day99Rolling AS old_var, new.VaR1Day99Rolling AS new_var
FROM old FULL JOIN new USING (trade_date)
WHERE trade_date >= (
  SELECT min(CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END) FROM price_feed WHERE ticker IS NOT NULL
)
