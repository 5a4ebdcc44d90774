-- Summary statistics per numeric column.
SELECT 'open_price' AS "column", count(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END)::BIGINT AS count, avg(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END) AS mean, stddev_samp(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END) AS std, min(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END) AS min,
  quantile_cont(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END, 0.25) AS p25, quantile_cont(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END, 0.5) AS p50, quantile_cont(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END, 0.75) AS p75, max(CASE WHEN (open_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open_price END) AS max FROM daily_prices
UNION ALL
SELECT 'close_price' AS "column", count(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END)::BIGINT AS count, avg(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END) AS mean, stddev_samp(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END) AS std, min(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END) AS min,
  quantile_cont(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END, 0.25) AS p25, quantile_cont(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END, 0.5) AS p50, quantile_cont(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END, 0.75) AS p75, max(CASE WHEN (close_price::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close_price END) AS max FROM daily_prices
UNION ALL
SELECT 'volume' AS "column", count(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END)::BIGINT AS count, avg(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END) AS mean, stddev_samp(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END) AS std, min(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END) AS min,
  quantile_cont(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END, 0.25) AS p25, quantile_cont(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END, 0.5) AS p50, quantile_cont(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END, 0.75) AS p75, max(CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END) AS max FROM daily_prices
UNION ALL
SELECT 'quarter' AS "column", count(quarter::DOUBLE)::BIGINT AS count, avg(quarter::DOUBLE) AS mean, stddev_samp(quarter::DOUBLE) AS std, min(quarter::DOUBLE) AS min,
  quantile_cont(quarter::DOUBLE, 0.25) AS p25, quantile_cont(quarter::DOUBLE, 0.5) AS p50, quantile_cont(quarter::DOUBLE, 0.75) AS p75, max(quarter::DOUBLE) AS max FROM daily_prices
UNION ALL
SELECT 'year' AS "column", count(year::DOUBLE)::BIGINT AS count, avg(year::DOUBLE) AS mean, stddev_samp(year::DOUBLE) AS std, min(year::DOUBLE) AS min,
  quantile_cont(year::DOUBLE, 0.25) AS p25, quantile_cont(year::DOUBLE, 0.5) AS p50, quantile_cont(year::DOUBLE, 0.75) AS p75, max(year::DOUBLE) AS max FROM daily_prices
UNION ALL
SELECT 'current_ratio' AS "column", count(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END)::BIGINT AS count, avg(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END) AS mean, stddev_samp(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END) AS std, min(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END) AS min,
  quantile_cont(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END, 0.25) AS p25, quantile_cont(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END, 0.5) AS p50, quantile_cont(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END, 0.75) AS p75, max(CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END) AS max FROM daily_prices
UNION ALL
SELECT 'debt_equity_ratio' AS "column", count(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END)::BIGINT AS count, avg(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END) AS mean, stddev_samp(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END) AS std, min(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END) AS min,
  quantile_cont(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END, 0.25) AS p25, quantile_cont(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END, 0.5) AS p50, quantile_cont(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END, 0.75) AS p75, max(CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END) AS max FROM daily_prices
UNION ALL
SELECT 'return_on_equity' AS "column", count(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END)::BIGINT AS count, avg(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END) AS mean, stddev_samp(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END) AS std, min(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END) AS min,
  quantile_cont(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END, 0.25) AS p25, quantile_cont(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END, 0.5) AS p50, quantile_cont(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END, 0.75) AS p75, max(CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END) AS max FROM daily_prices
UNION ALL
SELECT 'return_on_assets' AS "column", count(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END)::BIGINT AS count, avg(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END) AS mean, stddev_samp(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END) AS std, min(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END) AS min,
  quantile_cont(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END, 0.25) AS p25, quantile_cont(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END, 0.5) AS p50, quantile_cont(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END, 0.75) AS p75, max(CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END) AS max FROM daily_prices
UNION ALL
SELECT 'net_profit_margin' AS "column", count(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END)::BIGINT AS count, avg(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END) AS mean, stddev_samp(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END) AS std, min(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END) AS min,
  quantile_cont(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END, 0.25) AS p25, quantile_cont(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END, 0.5) AS p50, quantile_cont(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END, 0.75) AS p75, max(CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END) AS max FROM daily_prices
UNION ALL
SELECT 'gross_margin' AS "column", count(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END)::BIGINT AS count, avg(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END) AS mean, stddev_samp(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END) AS std, min(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END) AS min,
  quantile_cont(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END, 0.25) AS p25, quantile_cont(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END, 0.5) AS p50, quantile_cont(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END, 0.75) AS p75, max(CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END) AS max FROM daily_prices
