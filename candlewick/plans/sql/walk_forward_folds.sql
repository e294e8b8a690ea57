WITH p AS (
    SELECT symbol, timeframe, ts,
           lead(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts) / close - 1 AS pct_change
    FROM clean_bars
), l AS (
    SELECT symbol, timeframe, ts FROM p WHERE pct_change > 0.001 OR pct_change < -0.001
), n AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) - 1 AS rn,
           count(*) OVER (PARTITION BY symbol, timeframe) AS n
    FROM l
), f AS (
    SELECT n.*, f.fold, n.n // 6 AS s FROM n CROSS JOIN range(5) AS f(fold)
)
SELECT symbol, timeframe, fold::INT AS fold, ts,
       CASE WHEN rn < n - (5 - fold) * s THEN 'train' ELSE 'test' END AS role
FROM f
WHERE s > 0 AND rn < n - (4 - fold) * s
