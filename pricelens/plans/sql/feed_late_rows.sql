-- Feed rows loaded more than one day after their trade date.
SELECT batch_id, loaded_at, ticker, trade_date, (loaded_at::DATE - CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END)::INT AS delay_days
FROM price_feed WHERE (loaded_at::DATE - CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END) > 1
