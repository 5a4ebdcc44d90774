-- One row per portfolio and ticker held, with its weight and the portfolio's.
SELECT portfolio_id, ticker, sum(weight) AS weight, sum(sum(weight)) OVER (PARTITION BY portfolio_id) AS total
FROM (SELECT DISTINCT portfolio_id, ticker, weight FROM portfolio_members WHERE ticker IS NOT NULL AND weight::VARCHAR NOT IN ('nan', '-nan') AND weight > 0 AND weight < 'infinity'::DOUBLE)
GROUP BY portfolio_id, ticker
