-- Per column, values neither NULL nor the text NULL, Null or null.
SELECT
  count_if(ticker IS NOT NULL AND ticker NOT IN ('NULL', 'Null', 'null'))::BIGINT AS ticker,
  count_if(trade_date IS NOT NULL AND trade_date NOT IN ('NULL', 'Null', 'null'))::BIGINT AS trade_date,
  count_if(open_price IS NOT NULL)::BIGINT AS open_price,
  count_if(close_price IS NOT NULL)::BIGINT AS close_price,
  count_if(volume IS NOT NULL)::BIGINT AS volume,
  count_if(quarter IS NOT NULL)::BIGINT AS quarter,
  count_if(year IS NOT NULL)::BIGINT AS year,
  count_if(current_ratio IS NOT NULL)::BIGINT AS current_ratio,
  count_if(debt_equity_ratio IS NOT NULL)::BIGINT AS debt_equity_ratio,
  count_if(return_on_equity IS NOT NULL)::BIGINT AS return_on_equity,
  count_if(return_on_assets IS NOT NULL)::BIGINT AS return_on_assets,
  count_if(net_profit_margin IS NOT NULL)::BIGINT AS net_profit_margin,
  count_if(gross_margin IS NOT NULL)::BIGINT AS gross_margin
FROM daily_prices
