-- Per column: position, type, non-missing values and the row count.
WITH c AS (SELECT count(*) AS t, count_if(NOT ticker IS NULL) AS n0, count_if(NOT trade_date IS NULL) AS n1, count_if(NOT (open_price IS NULL OR (open_price::VARCHAR IN ('nan', '-nan')))) AS n2, count_if(NOT (close_price IS NULL OR (close_price::VARCHAR IN ('nan', '-nan')))) AS n3, count_if(NOT (volume IS NULL OR (volume::VARCHAR IN ('nan', '-nan')))) AS n4, count_if(NOT quarter IS NULL) AS n5, count_if(NOT year IS NULL) AS n6, count_if(NOT (current_ratio IS NULL OR (current_ratio::VARCHAR IN ('nan', '-nan')))) AS n7, count_if(NOT (debt_equity_ratio IS NULL OR (debt_equity_ratio::VARCHAR IN ('nan', '-nan')))) AS n8, count_if(NOT (return_on_equity IS NULL OR (return_on_equity::VARCHAR IN ('nan', '-nan')))) AS n9, count_if(NOT (return_on_assets IS NULL OR (return_on_assets::VARCHAR IN ('nan', '-nan')))) AS n10, count_if(NOT (net_profit_margin IS NULL OR (net_profit_margin::VARCHAR IN ('nan', '-nan')))) AS n11, count_if(NOT (gross_margin IS NULL OR (gross_margin::VARCHAR IN ('nan', '-nan')))) AS n12 FROM daily_prices)
SELECT 1 AS position, 'ticker' AS column_name, 'string' AS data_type, n0::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 2 AS position, 'trade_date' AS column_name, 'string' AS data_type, n1::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 3 AS position, 'open_price' AS column_name, 'double' AS data_type, n2::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 4 AS position, 'close_price' AS column_name, 'double' AS data_type, n3::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 5 AS position, 'volume' AS column_name, 'double' AS data_type, n4::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 6 AS position, 'quarter' AS column_name, 'int' AS data_type, n5::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 7 AS position, 'year' AS column_name, 'int' AS data_type, n6::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 8 AS position, 'current_ratio' AS column_name, 'double' AS data_type, n7::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 9 AS position, 'debt_equity_ratio' AS column_name, 'double' AS data_type, n8::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 10 AS position, 'return_on_equity' AS column_name, 'double' AS data_type, n9::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 11 AS position, 'return_on_assets' AS column_name, 'double' AS data_type, n10::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 12 AS position, 'net_profit_margin' AS column_name, 'double' AS data_type, n11::BIGINT AS non_missing, t::BIGINT AS rows FROM c
UNION ALL
SELECT 13 AS position, 'gross_margin' AS column_name, 'double' AS data_type, n12::BIGINT AS non_missing, t::BIGINT AS rows FROM c
