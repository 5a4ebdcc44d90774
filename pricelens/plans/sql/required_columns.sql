-- Presence and missing values of the columns risk needs.
SELECT 'ticker' AS "column", true AS present, count_if(ticker IS NULL)::BIGINT AS missing, CASE WHEN count_if(ticker IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM daily_prices
UNION ALL
SELECT 'trade_date' AS "column", true AS present, count_if(trade_date IS NULL)::BIGINT AS missing, CASE WHEN count_if(trade_date IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM daily_prices
UNION ALL
SELECT 'close_price' AS "column", true AS present, count_if((close_price IS NULL OR (close_price::VARCHAR IN ('nan', '-nan'))))::BIGINT AS missing, CASE WHEN count_if((close_price IS NULL OR (close_price::VARCHAR IN ('nan', '-nan')))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM daily_prices
UNION ALL
SELECT 'volume' AS "column", true AS present, count_if((volume IS NULL OR (volume::VARCHAR IN ('nan', '-nan'))))::BIGINT AS missing, CASE WHEN count_if((volume IS NULL OR (volume::VARCHAR IN ('nan', '-nan')))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM daily_prices
