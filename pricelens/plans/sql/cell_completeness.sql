-- Whole-table completeness.
WITH c AS (SELECT count(*) AS t, count_if(ticker IS NULL) AS m0, count_if(trade_date IS NULL) AS m1, count_if((open_price IS NULL OR (open_price::VARCHAR IN ('nan', '-nan')))) AS m2, count_if((close_price IS NULL OR (close_price::VARCHAR IN ('nan', '-nan')))) AS m3, count_if((volume IS NULL OR (volume::VARCHAR IN ('nan', '-nan')))) AS m4, count_if(quarter IS NULL) AS m5, count_if(year IS NULL) AS m6, count_if((current_ratio IS NULL OR (current_ratio::VARCHAR IN ('nan', '-nan')))) AS m7, count_if((debt_equity_ratio IS NULL OR (debt_equity_ratio::VARCHAR IN ('nan', '-nan')))) AS m8, count_if((return_on_equity IS NULL OR (return_on_equity::VARCHAR IN ('nan', '-nan')))) AS m9, count_if((return_on_assets IS NULL OR (return_on_assets::VARCHAR IN ('nan', '-nan')))) AS m10, count_if((net_profit_margin IS NULL OR (net_profit_margin::VARCHAR IN ('nan', '-nan')))) AS m11, count_if((gross_margin IS NULL OR (gross_margin::VARCHAR IN ('nan', '-nan')))) AS m12 FROM daily_prices)
SELECT (t * 13)::BIGINT AS total_cells, (m0 + m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11 + m12)::BIGINT AS missing_cells,
  CASE WHEN t > 0 THEN 100.0 * (t * 13 - (m0 + m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11 + m12))::DOUBLE / (t * 13)::DOUBLE END AS completeness_pct,
  ((m0 > 0)::INT + (m1 > 0)::INT + (m2 > 0)::INT + (m3 > 0)::INT + (m4 > 0)::INT + (m5 > 0)::INT + (m6 > 0)::INT + (m7 > 0)::INT + (m8 > 0)::INT + (m9 > 0)::INT + (m10 > 0)::INT + (m11 > 0)::INT + (m12 > 0)::INT)::INT AS columns_affected
FROM c
