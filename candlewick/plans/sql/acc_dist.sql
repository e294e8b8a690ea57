WITH c AS (
    SELECT symbol, timeframe, ts,
           coalesce(CASE WHEN high = low THEN 0 ELSE ((close - low) - (high - close)) / (high - low) END * volume, 0) AS mf
    FROM clean_bars
)
SELECT symbol, timeframe, ts,
       sum(mf) OVER (PARTITION BY symbol, timeframe ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ad
FROM c
