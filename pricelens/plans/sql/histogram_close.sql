-- Histogram of closes, 100 bins.
WITH vals AS (SELECT close_price AS v FROM daily_prices WHERE close_price IS NOT NULL AND NOT (close_price::VARCHAR IN ('nan', '-nan'))),
rng0 AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM vals),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0 WHERE n > 0),
cnt AS (SELECT least(100, floor((v - lo) / (hi - lo) * 100)::INT + 1) AS bin, count(*) AS c FROM vals, rng GROUP BY 1),
grid AS (SELECT b::INT AS bin, lo, hi FROM rng, range(1, 100 + 1) t(b))
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 100 AS lower, lo + g.bin * (hi - lo) / 100 AS upper, coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN cnt c ON g.bin = c.bin
