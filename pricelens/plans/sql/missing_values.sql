-- Columns with missing values, worst first.
WITH c AS (SELECT count(*) AS t, count_if(ticker IS NULL) AS m0, count_if(trade_date IS NULL) AS m1, count_if((open_price IS NULL OR (open_price::VARCHAR IN ('nan', '-nan')))) AS m2, count_if((close_price IS NULL OR (close_price::VARCHAR IN ('nan', '-nan')))) AS m3, count_if((volume IS NULL OR (volume::VARCHAR IN ('nan', '-nan')))) AS m4, count_if(quarter IS NULL) AS m5, count_if(year IS NULL) AS m6, count_if((current_ratio IS NULL OR (current_ratio::VARCHAR IN ('nan', '-nan')))) AS m7, count_if((debt_equity_ratio IS NULL OR (debt_equity_ratio::VARCHAR IN ('nan', '-nan')))) AS m8, count_if((return_on_equity IS NULL OR (return_on_equity::VARCHAR IN ('nan', '-nan')))) AS m9, count_if((return_on_assets IS NULL OR (return_on_assets::VARCHAR IN ('nan', '-nan')))) AS m10, count_if((net_profit_margin IS NULL OR (net_profit_margin::VARCHAR IN ('nan', '-nan')))) AS m11, count_if((gross_margin IS NULL OR (gross_margin::VARCHAR IN ('nan', '-nan')))) AS m12 FROM daily_prices),
l AS (
SELECT 1 AS pos, 'ticker' AS col, m0 AS missing, t FROM c
UNION ALL
SELECT 2 AS pos, 'trade_date' AS col, m1 AS missing, t FROM c
UNION ALL
SELECT 3 AS pos, 'open_price' AS col, m2 AS missing, t FROM c
UNION ALL
SELECT 4 AS pos, 'close_price' AS col, m3 AS missing, t FROM c
UNION ALL
SELECT 5 AS pos, 'volume' AS col, m4 AS missing, t FROM c
UNION ALL
SELECT 6 AS pos, 'quarter' AS col, m5 AS missing, t FROM c
UNION ALL
SELECT 7 AS pos, 'year' AS col, m6 AS missing, t FROM c
UNION ALL
SELECT 8 AS pos, 'current_ratio' AS col, m7 AS missing, t FROM c
UNION ALL
SELECT 9 AS pos, 'debt_equity_ratio' AS col, m8 AS missing, t FROM c
UNION ALL
SELECT 10 AS pos, 'return_on_equity' AS col, m9 AS missing, t FROM c
UNION ALL
SELECT 11 AS pos, 'return_on_assets' AS col, m10 AS missing, t FROM c
UNION ALL
SELECT 12 AS pos, 'net_profit_margin' AS col, m11 AS missing, t FROM c
UNION ALL
SELECT 13 AS pos, 'gross_margin' AS col, m12 AS missing, t FROM c
)
SELECT row_number() OVER (ORDER BY missing DESC, pos)::INT AS rank, col AS "column", missing::BIGINT AS missing,
  ((missing::HUGEINT * 20000 + t) // (2 * t))::DOUBLE / 100 AS missing_pct
FROM l WHERE missing > 0
