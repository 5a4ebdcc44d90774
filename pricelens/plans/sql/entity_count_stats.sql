-- Distribution of rows per ticker.
WITH ec AS (SELECT ticker, count(*)::BIGINT AS n FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT count(n)::BIGINT AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n)::DOUBLE AS min, quantile_cont(n, 0.25) AS p25,
  quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n)::DOUBLE AS max FROM ec
