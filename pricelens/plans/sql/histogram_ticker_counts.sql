-- Histogram of rows per ticker, 50 bins.
WITH ec AS (SELECT ticker, count(*)::BIGINT AS n FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker),
vals AS (SELECT n::DOUBLE AS v FROM ec WHERE n::DOUBLE IS NOT NULL AND NOT isnan(n::DOUBLE)),
rng0 AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM vals),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0 WHERE n > 0),
cnt AS (SELECT least(50, floor((v - lo) / (hi - lo) * 50)::INT + 1) AS bin, count(*) AS c FROM vals, rng GROUP BY 1),
grid AS (SELECT b::INT AS bin, lo, hi FROM rng, range(1, 50 + 1) t(b))
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 50 AS lower, lo + g.bin * (hi - lo) / 50 AS upper, coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN cnt c ON g.bin = c.bin
