-- Time coverage of the panel.
SELECT min(d) AS first_date, max(d) AS last_date, (max(d) - min(d))::INT AS span_days, count(DISTINCT d)::BIGINT AS distinct_dates,
  min(year)::INT AS first_year, max(year)::INT AS last_year, count(DISTINCT ticker)::BIGINT AS distinct_tickers
FROM (SELECT CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS d, year, ticker FROM daily_prices)
