WITH p AS (
    SELECT symbol, timeframe, ts,
           lead(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts) / close - 1 AS pct_change
    FROM clean_bars
)
SELECT symbol, timeframe, ts, pct_change, CASE WHEN pct_change > 0.001 THEN 1 ELSE 0 END::INT AS target
FROM p WHERE pct_change > 0.001 OR pct_change < -0.001
