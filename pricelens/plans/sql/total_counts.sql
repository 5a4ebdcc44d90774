-- The row count under every column name.
SELECT
  count(*)::BIGINT AS ticker,
  count(*)::BIGINT AS trade_date,
  count(*)::BIGINT AS open_price,
  count(*)::BIGINT AS close_price,
  count(*)::BIGINT AS volume,
  count(*)::BIGINT AS quarter,
  count(*)::BIGINT AS year,
  count(*)::BIGINT AS current_ratio,
  count(*)::BIGINT AS debt_equity_ratio,
  count(*)::BIGINT AS return_on_equity,
  count(*)::BIGINT AS return_on_assets,
  count(*)::BIGINT AS net_profit_margin,
  count(*)::BIGINT AS gross_margin
FROM daily_prices
