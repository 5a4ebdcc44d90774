-- Box-plot figures of closes.
WITH vals AS (SELECT close_price AS v FROM daily_prices WHERE close_price IS NOT NULL AND NOT (close_price::VARCHAR IN ('nan', '-nan'))),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM vals)
SELECT q1, median, q3, q3 - q1 AS iqr,
  (SELECT min(v) FROM vals WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(v) FROM vals WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM vals WHERE v < q1 - 1.5 * (q3 - q1))::BIGINT AS outliers_low,
  (SELECT count(*) FROM vals WHERE v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers_high
FROM q
