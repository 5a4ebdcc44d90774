SELECT line_id, f[1] AS ticker, f[2] AS trade_date, try_cast(f[3] AS DOUBLE) AS open_price, try_cast(f[4] AS DOUBLE) AS close_price,
    try_cast(replace(f[5], ',', '') AS DOUBLE) AS volume, try_cast(f[6] AS INT) AS quarter, try_cast(f[7] AS INT) AS year,
    try_cast(f[8] AS DOUBLE) AS current_ratio, try_cast(f[9] AS DOUBLE) AS debt_equity_ratio, try_cast(f[10] AS DOUBLE) AS return_on_equity,
    try_cast(f[11] AS DOUBLE) AS return_on_assets, try_cast(f[12] AS DOUBLE) AS net_profit_margin, try_cast(f[13] AS DOUBLE) AS gross_margin
FROM {extract_fields}
WHERE len(f) = 13
