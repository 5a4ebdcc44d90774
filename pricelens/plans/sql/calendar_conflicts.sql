-- ISO dates whose stored labels conflict with each other or with the date.
WITH d AS (SELECT CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS td, year, quarter FROM daily_prices)
SELECT td AS trade_date, count(*)::BIGINT AS n_rows,
  count(DISTINCT (coalesce(year::VARCHAR, '~'), coalesce(quarter::VARCHAR, '~')))::BIGINT AS n_labels,
  count_if(NOT coalesce(year = year(td) AND quarter = quarter(td), false))::BIGINT AS n_mismatched
FROM d WHERE td IS NOT NULL GROUP BY td
HAVING count(DISTINCT (coalesce(year::VARCHAR, '~'), coalesce(quarter::VARCHAR, '~'))) > 1
    OR count_if(NOT coalesce(year = year(td) AND quarter = quarter(td), false)) > 0
