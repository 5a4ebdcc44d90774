-- Present counts in long form.
WITH pc AS (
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
)
SELECT 'ticker' AS LogicalAttribute, ticker AS val FROM pc
UNION ALL
SELECT 'trade_date' AS LogicalAttribute, trade_date AS val FROM pc
UNION ALL
SELECT 'open_price' AS LogicalAttribute, open_price AS val FROM pc
UNION ALL
SELECT 'close_price' AS LogicalAttribute, close_price AS val FROM pc
UNION ALL
SELECT 'volume' AS LogicalAttribute, volume AS val FROM pc
UNION ALL
SELECT 'quarter' AS LogicalAttribute, quarter AS val FROM pc
UNION ALL
SELECT 'year' AS LogicalAttribute, year AS val FROM pc
UNION ALL
SELECT 'current_ratio' AS LogicalAttribute, current_ratio AS val FROM pc
UNION ALL
SELECT 'debt_equity_ratio' AS LogicalAttribute, debt_equity_ratio AS val FROM pc
UNION ALL
SELECT 'return_on_equity' AS LogicalAttribute, return_on_equity AS val FROM pc
UNION ALL
SELECT 'return_on_assets' AS LogicalAttribute, return_on_assets AS val FROM pc
UNION ALL
SELECT 'net_profit_margin' AS LogicalAttribute, net_profit_margin AS val FROM pc
UNION ALL
SELECT 'gross_margin' AS LogicalAttribute, gross_margin AS val FROM pc
