-- Sign profile of close, volume and open.
SELECT 'close_price' AS "column", count_if(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END < 0)::BIGINT AS negative, count_if(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END = 0)::BIGINT AS zero,
  count_if((close_price IS NULL OR (close_price::VARCHAR IN ('nan', '-nan'))))::BIGINT AS missing, min(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END) AS min_value, max(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END) AS max_value FROM daily_prices
UNION ALL
SELECT 'volume' AS "column", count_if(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END < 0)::BIGINT AS negative, count_if(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END = 0)::BIGINT AS zero,
  count_if((volume IS NULL OR (volume::VARCHAR IN ('nan', '-nan'))))::BIGINT AS missing, min(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END) AS min_value, max(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END) AS max_value FROM daily_prices
UNION ALL
SELECT 'open_price' AS "column", count_if(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END < 0)::BIGINT AS negative, count_if(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END = 0)::BIGINT AS zero,
  count_if((open_price IS NULL OR (open_price::VARCHAR IN ('nan', '-nan'))))::BIGINT AS missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM daily_prices
