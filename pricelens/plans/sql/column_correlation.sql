-- Pearson correlation of every pair of ratio columns.
WITH v AS (SELECT CASE WHEN (current_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE current_ratio END AS current_ratio, CASE WHEN (debt_equity_ratio::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE debt_equity_ratio END AS debt_equity_ratio, CASE WHEN (return_on_equity::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_equity END AS return_on_equity, CASE WHEN (return_on_assets::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE return_on_assets END AS return_on_assets, CASE WHEN (net_profit_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE net_profit_margin END AS net_profit_margin, CASE WHEN (gross_margin::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE gross_margin END AS gross_margin FROM daily_prices)
SELECT 'current_ratio' AS a, 'current_ratio' AS b, count_if(current_ratio IS NOT NULL AND current_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(current_ratio IS NOT NULL AND current_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN current_ratio IS NOT NULL THEN current_ratio END) < max(CASE WHEN current_ratio IS NOT NULL THEN current_ratio END)
   AND min(CASE WHEN current_ratio IS NOT NULL THEN current_ratio END) < max(CASE WHEN current_ratio IS NOT NULL THEN current_ratio END) THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'current_ratio' AS a, 'debt_equity_ratio' AS b, count_if(current_ratio IS NOT NULL AND debt_equity_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(current_ratio IS NOT NULL AND debt_equity_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN current_ratio END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN current_ratio END)
   AND min(CASE WHEN current_ratio IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN current_ratio IS NOT NULL THEN debt_equity_ratio END) THEN corr(current_ratio, debt_equity_ratio) END AS corr FROM v
UNION ALL
SELECT 'current_ratio' AS a, 'return_on_equity' AS b, count_if(current_ratio IS NOT NULL AND return_on_equity IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(current_ratio IS NOT NULL AND return_on_equity IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN current_ratio END) < max(CASE WHEN return_on_equity IS NOT NULL THEN current_ratio END)
   AND min(CASE WHEN current_ratio IS NOT NULL THEN return_on_equity END) < max(CASE WHEN current_ratio IS NOT NULL THEN return_on_equity END) THEN corr(current_ratio, return_on_equity) END AS corr FROM v
UNION ALL
SELECT 'current_ratio' AS a, 'return_on_assets' AS b, count_if(current_ratio IS NOT NULL AND return_on_assets IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(current_ratio IS NOT NULL AND return_on_assets IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN current_ratio END) < max(CASE WHEN return_on_assets IS NOT NULL THEN current_ratio END)
   AND min(CASE WHEN current_ratio IS NOT NULL THEN return_on_assets END) < max(CASE WHEN current_ratio IS NOT NULL THEN return_on_assets END) THEN corr(current_ratio, return_on_assets) END AS corr FROM v
UNION ALL
SELECT 'current_ratio' AS a, 'net_profit_margin' AS b, count_if(current_ratio IS NOT NULL AND net_profit_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(current_ratio IS NOT NULL AND net_profit_margin IS NOT NULL) >= 2
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN current_ratio END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN current_ratio END)
   AND min(CASE WHEN current_ratio IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN current_ratio IS NOT NULL THEN net_profit_margin END) THEN corr(current_ratio, net_profit_margin) END AS corr FROM v
UNION ALL
SELECT 'current_ratio' AS a, 'gross_margin' AS b, count_if(current_ratio IS NOT NULL AND gross_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(current_ratio IS NOT NULL AND gross_margin IS NOT NULL) >= 2
   AND min(CASE WHEN gross_margin IS NOT NULL THEN current_ratio END) < max(CASE WHEN gross_margin IS NOT NULL THEN current_ratio END)
   AND min(CASE WHEN current_ratio IS NOT NULL THEN gross_margin END) < max(CASE WHEN current_ratio IS NOT NULL THEN gross_margin END) THEN corr(current_ratio, gross_margin) END AS corr FROM v
UNION ALL
SELECT 'debt_equity_ratio' AS a, 'current_ratio' AS b, count_if(debt_equity_ratio IS NOT NULL AND current_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(debt_equity_ratio IS NOT NULL AND current_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN current_ratio IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN current_ratio IS NOT NULL THEN debt_equity_ratio END)
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN current_ratio END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN current_ratio END) THEN corr(debt_equity_ratio, current_ratio) END AS corr FROM v
UNION ALL
SELECT 'debt_equity_ratio' AS a, 'debt_equity_ratio' AS b, count_if(debt_equity_ratio IS NOT NULL AND debt_equity_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(debt_equity_ratio IS NOT NULL AND debt_equity_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN debt_equity_ratio END)
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN debt_equity_ratio END) THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'debt_equity_ratio' AS a, 'return_on_equity' AS b, count_if(debt_equity_ratio IS NOT NULL AND return_on_equity IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(debt_equity_ratio IS NOT NULL AND return_on_equity IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN return_on_equity IS NOT NULL THEN debt_equity_ratio END)
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_equity END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_equity END) THEN corr(debt_equity_ratio, return_on_equity) END AS corr FROM v
UNION ALL
SELECT 'debt_equity_ratio' AS a, 'return_on_assets' AS b, count_if(debt_equity_ratio IS NOT NULL AND return_on_assets IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(debt_equity_ratio IS NOT NULL AND return_on_assets IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN return_on_assets IS NOT NULL THEN debt_equity_ratio END)
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_assets END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_assets END) THEN corr(debt_equity_ratio, return_on_assets) END AS corr FROM v
UNION ALL
SELECT 'debt_equity_ratio' AS a, 'net_profit_margin' AS b, count_if(debt_equity_ratio IS NOT NULL AND net_profit_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(debt_equity_ratio IS NOT NULL AND net_profit_margin IS NOT NULL) >= 2
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN debt_equity_ratio END)
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN net_profit_margin END) THEN corr(debt_equity_ratio, net_profit_margin) END AS corr FROM v
UNION ALL
SELECT 'debt_equity_ratio' AS a, 'gross_margin' AS b, count_if(debt_equity_ratio IS NOT NULL AND gross_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(debt_equity_ratio IS NOT NULL AND gross_margin IS NOT NULL) >= 2
   AND min(CASE WHEN gross_margin IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN gross_margin IS NOT NULL THEN debt_equity_ratio END)
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN gross_margin END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN gross_margin END) THEN corr(debt_equity_ratio, gross_margin) END AS corr FROM v
UNION ALL
SELECT 'return_on_equity' AS a, 'current_ratio' AS b, count_if(return_on_equity IS NOT NULL AND current_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_equity IS NOT NULL AND current_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN current_ratio IS NOT NULL THEN return_on_equity END) < max(CASE WHEN current_ratio IS NOT NULL THEN return_on_equity END)
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN current_ratio END) < max(CASE WHEN return_on_equity IS NOT NULL THEN current_ratio END) THEN corr(return_on_equity, current_ratio) END AS corr FROM v
UNION ALL
SELECT 'return_on_equity' AS a, 'debt_equity_ratio' AS b, count_if(return_on_equity IS NOT NULL AND debt_equity_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_equity IS NOT NULL AND debt_equity_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_equity END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_equity END)
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN return_on_equity IS NOT NULL THEN debt_equity_ratio END) THEN corr(return_on_equity, debt_equity_ratio) END AS corr FROM v
UNION ALL
SELECT 'return_on_equity' AS a, 'return_on_equity' AS b, count_if(return_on_equity IS NOT NULL AND return_on_equity IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_equity IS NOT NULL AND return_on_equity IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN return_on_equity END) < max(CASE WHEN return_on_equity IS NOT NULL THEN return_on_equity END)
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN return_on_equity END) < max(CASE WHEN return_on_equity IS NOT NULL THEN return_on_equity END) THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'return_on_equity' AS a, 'return_on_assets' AS b, count_if(return_on_equity IS NOT NULL AND return_on_assets IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_equity IS NOT NULL AND return_on_assets IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN return_on_equity END) < max(CASE WHEN return_on_assets IS NOT NULL THEN return_on_equity END)
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN return_on_assets END) < max(CASE WHEN return_on_equity IS NOT NULL THEN return_on_assets END) THEN corr(return_on_equity, return_on_assets) END AS corr FROM v
UNION ALL
SELECT 'return_on_equity' AS a, 'net_profit_margin' AS b, count_if(return_on_equity IS NOT NULL AND net_profit_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_equity IS NOT NULL AND net_profit_margin IS NOT NULL) >= 2
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_equity END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_equity END)
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN return_on_equity IS NOT NULL THEN net_profit_margin END) THEN corr(return_on_equity, net_profit_margin) END AS corr FROM v
UNION ALL
SELECT 'return_on_equity' AS a, 'gross_margin' AS b, count_if(return_on_equity IS NOT NULL AND gross_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_equity IS NOT NULL AND gross_margin IS NOT NULL) >= 2
   AND min(CASE WHEN gross_margin IS NOT NULL THEN return_on_equity END) < max(CASE WHEN gross_margin IS NOT NULL THEN return_on_equity END)
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN gross_margin END) < max(CASE WHEN return_on_equity IS NOT NULL THEN gross_margin END) THEN corr(return_on_equity, gross_margin) END AS corr FROM v
UNION ALL
SELECT 'return_on_assets' AS a, 'current_ratio' AS b, count_if(return_on_assets IS NOT NULL AND current_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_assets IS NOT NULL AND current_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN current_ratio IS NOT NULL THEN return_on_assets END) < max(CASE WHEN current_ratio IS NOT NULL THEN return_on_assets END)
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN current_ratio END) < max(CASE WHEN return_on_assets IS NOT NULL THEN current_ratio END) THEN corr(return_on_assets, current_ratio) END AS corr FROM v
UNION ALL
SELECT 'return_on_assets' AS a, 'debt_equity_ratio' AS b, count_if(return_on_assets IS NOT NULL AND debt_equity_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_assets IS NOT NULL AND debt_equity_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_assets END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN return_on_assets END)
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN return_on_assets IS NOT NULL THEN debt_equity_ratio END) THEN corr(return_on_assets, debt_equity_ratio) END AS corr FROM v
UNION ALL
SELECT 'return_on_assets' AS a, 'return_on_equity' AS b, count_if(return_on_assets IS NOT NULL AND return_on_equity IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_assets IS NOT NULL AND return_on_equity IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN return_on_assets END) < max(CASE WHEN return_on_equity IS NOT NULL THEN return_on_assets END)
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN return_on_equity END) < max(CASE WHEN return_on_assets IS NOT NULL THEN return_on_equity END) THEN corr(return_on_assets, return_on_equity) END AS corr FROM v
UNION ALL
SELECT 'return_on_assets' AS a, 'return_on_assets' AS b, count_if(return_on_assets IS NOT NULL AND return_on_assets IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_assets IS NOT NULL AND return_on_assets IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN return_on_assets END) < max(CASE WHEN return_on_assets IS NOT NULL THEN return_on_assets END)
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN return_on_assets END) < max(CASE WHEN return_on_assets IS NOT NULL THEN return_on_assets END) THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'return_on_assets' AS a, 'net_profit_margin' AS b, count_if(return_on_assets IS NOT NULL AND net_profit_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_assets IS NOT NULL AND net_profit_margin IS NOT NULL) >= 2
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_assets END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_assets END)
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN return_on_assets IS NOT NULL THEN net_profit_margin END) THEN corr(return_on_assets, net_profit_margin) END AS corr FROM v
UNION ALL
SELECT 'return_on_assets' AS a, 'gross_margin' AS b, count_if(return_on_assets IS NOT NULL AND gross_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(return_on_assets IS NOT NULL AND gross_margin IS NOT NULL) >= 2
   AND min(CASE WHEN gross_margin IS NOT NULL THEN return_on_assets END) < max(CASE WHEN gross_margin IS NOT NULL THEN return_on_assets END)
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN gross_margin END) < max(CASE WHEN return_on_assets IS NOT NULL THEN gross_margin END) THEN corr(return_on_assets, gross_margin) END AS corr FROM v
UNION ALL
SELECT 'net_profit_margin' AS a, 'current_ratio' AS b, count_if(net_profit_margin IS NOT NULL AND current_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(net_profit_margin IS NOT NULL AND current_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN current_ratio IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN current_ratio IS NOT NULL THEN net_profit_margin END)
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN current_ratio END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN current_ratio END) THEN corr(net_profit_margin, current_ratio) END AS corr FROM v
UNION ALL
SELECT 'net_profit_margin' AS a, 'debt_equity_ratio' AS b, count_if(net_profit_margin IS NOT NULL AND debt_equity_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(net_profit_margin IS NOT NULL AND debt_equity_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN net_profit_margin END)
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN debt_equity_ratio END) THEN corr(net_profit_margin, debt_equity_ratio) END AS corr FROM v
UNION ALL
SELECT 'net_profit_margin' AS a, 'return_on_equity' AS b, count_if(net_profit_margin IS NOT NULL AND return_on_equity IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(net_profit_margin IS NOT NULL AND return_on_equity IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN return_on_equity IS NOT NULL THEN net_profit_margin END)
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_equity END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_equity END) THEN corr(net_profit_margin, return_on_equity) END AS corr FROM v
UNION ALL
SELECT 'net_profit_margin' AS a, 'return_on_assets' AS b, count_if(net_profit_margin IS NOT NULL AND return_on_assets IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(net_profit_margin IS NOT NULL AND return_on_assets IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN return_on_assets IS NOT NULL THEN net_profit_margin END)
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_assets END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN return_on_assets END) THEN corr(net_profit_margin, return_on_assets) END AS corr FROM v
UNION ALL
SELECT 'net_profit_margin' AS a, 'net_profit_margin' AS b, count_if(net_profit_margin IS NOT NULL AND net_profit_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(net_profit_margin IS NOT NULL AND net_profit_margin IS NOT NULL) >= 2
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN net_profit_margin END)
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN net_profit_margin END) THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'net_profit_margin' AS a, 'gross_margin' AS b, count_if(net_profit_margin IS NOT NULL AND gross_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(net_profit_margin IS NOT NULL AND gross_margin IS NOT NULL) >= 2
   AND min(CASE WHEN gross_margin IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN gross_margin IS NOT NULL THEN net_profit_margin END)
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN gross_margin END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN gross_margin END) THEN corr(net_profit_margin, gross_margin) END AS corr FROM v
UNION ALL
SELECT 'gross_margin' AS a, 'current_ratio' AS b, count_if(gross_margin IS NOT NULL AND current_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(gross_margin IS NOT NULL AND current_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN current_ratio IS NOT NULL THEN gross_margin END) < max(CASE WHEN current_ratio IS NOT NULL THEN gross_margin END)
   AND min(CASE WHEN gross_margin IS NOT NULL THEN current_ratio END) < max(CASE WHEN gross_margin IS NOT NULL THEN current_ratio END) THEN corr(gross_margin, current_ratio) END AS corr FROM v
UNION ALL
SELECT 'gross_margin' AS a, 'debt_equity_ratio' AS b, count_if(gross_margin IS NOT NULL AND debt_equity_ratio IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(gross_margin IS NOT NULL AND debt_equity_ratio IS NOT NULL) >= 2
   AND min(CASE WHEN debt_equity_ratio IS NOT NULL THEN gross_margin END) < max(CASE WHEN debt_equity_ratio IS NOT NULL THEN gross_margin END)
   AND min(CASE WHEN gross_margin IS NOT NULL THEN debt_equity_ratio END) < max(CASE WHEN gross_margin IS NOT NULL THEN debt_equity_ratio END) THEN corr(gross_margin, debt_equity_ratio) END AS corr FROM v
UNION ALL
SELECT 'gross_margin' AS a, 'return_on_equity' AS b, count_if(gross_margin IS NOT NULL AND return_on_equity IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(gross_margin IS NOT NULL AND return_on_equity IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_equity IS NOT NULL THEN gross_margin END) < max(CASE WHEN return_on_equity IS NOT NULL THEN gross_margin END)
   AND min(CASE WHEN gross_margin IS NOT NULL THEN return_on_equity END) < max(CASE WHEN gross_margin IS NOT NULL THEN return_on_equity END) THEN corr(gross_margin, return_on_equity) END AS corr FROM v
UNION ALL
SELECT 'gross_margin' AS a, 'return_on_assets' AS b, count_if(gross_margin IS NOT NULL AND return_on_assets IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(gross_margin IS NOT NULL AND return_on_assets IS NOT NULL) >= 2
   AND min(CASE WHEN return_on_assets IS NOT NULL THEN gross_margin END) < max(CASE WHEN return_on_assets IS NOT NULL THEN gross_margin END)
   AND min(CASE WHEN gross_margin IS NOT NULL THEN return_on_assets END) < max(CASE WHEN gross_margin IS NOT NULL THEN return_on_assets END) THEN corr(gross_margin, return_on_assets) END AS corr FROM v
UNION ALL
SELECT 'gross_margin' AS a, 'net_profit_margin' AS b, count_if(gross_margin IS NOT NULL AND net_profit_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(gross_margin IS NOT NULL AND net_profit_margin IS NOT NULL) >= 2
   AND min(CASE WHEN net_profit_margin IS NOT NULL THEN gross_margin END) < max(CASE WHEN net_profit_margin IS NOT NULL THEN gross_margin END)
   AND min(CASE WHEN gross_margin IS NOT NULL THEN net_profit_margin END) < max(CASE WHEN gross_margin IS NOT NULL THEN net_profit_margin END) THEN corr(gross_margin, net_profit_margin) END AS corr FROM v
UNION ALL
SELECT 'gross_margin' AS a, 'gross_margin' AS b, count_if(gross_margin IS NOT NULL AND gross_margin IS NOT NULL)::BIGINT AS n, CASE WHEN count_if(gross_margin IS NOT NULL AND gross_margin IS NOT NULL) >= 2
   AND min(CASE WHEN gross_margin IS NOT NULL THEN gross_margin END) < max(CASE WHEN gross_margin IS NOT NULL THEN gross_margin END)
   AND min(CASE WHEN gross_margin IS NOT NULL THEN gross_margin END) < max(CASE WHEN gross_margin IS NOT NULL THEN gross_margin END) THEN 1.0 END AS corr FROM v
