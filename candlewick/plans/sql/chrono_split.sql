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
)
SELECT symbol, timeframe, ts, CASE WHEN rn >= n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM n
