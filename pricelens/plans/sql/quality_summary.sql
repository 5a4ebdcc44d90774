-- One-row data quality summary.
WITH k AS (SELECT count(*) AS n FROM daily_prices GROUP BY ticker, trade_date),
d AS (SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows FROM k)
SELECT count(*)::BIGINT AS rows, 13 AS columns, count(DISTINCT ticker)::BIGINT AS distinct_tickers,
  min(CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END) AS first_date, max(CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END) AS last_date, d.duplicate_rows,
  count_if(close_price < 0)::BIGINT AS negative_close, count_if(close_price = 0)::BIGINT AS zero_close,
  count_if(volume < 0)::BIGINT AS negative_volume, d.duplicate_rows > 0 AS has_duplicates,
  count_if(close_price <= 0) > 0 AS has_nonpositive_close,
  count_if(ticker IS NULL OR trade_date IS NULL OR (open_price IS NULL OR (open_price::VARCHAR IN ('nan', '-nan'))) OR (close_price IS NULL OR (close_price::VARCHAR IN ('nan', '-nan'))) OR (volume IS NULL OR (volume::VARCHAR IN ('nan', '-nan'))) OR quarter IS NULL OR year IS NULL OR (current_ratio IS NULL OR (current_ratio::VARCHAR IN ('nan', '-nan'))) OR (debt_equity_ratio IS NULL OR (debt_equity_ratio::VARCHAR IN ('nan', '-nan'))) OR (return_on_equity IS NULL OR (return_on_equity::VARCHAR IN ('nan', '-nan'))) OR (return_on_assets IS NULL OR (return_on_assets::VARCHAR IN ('nan', '-nan'))) OR (net_profit_margin IS NULL OR (net_profit_margin::VARCHAR IN ('nan', '-nan'))) OR (gross_margin IS NULL OR (gross_margin::VARCHAR IN ('nan', '-nan')))) > 0 AS has_missing
FROM daily_prices, d GROUP BY d.duplicate_rows
