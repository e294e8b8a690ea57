SELECT symbol, timeframe, ts,
       100 * (close - lag(close, 10) OVER s) / NULLIF(lag(close, 10) OVER s, 0) AS roc_10,
       100 * (close - lag(close, 20) OVER s) / NULLIF(lag(close, 20) OVER s, 0) AS roc_20
FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
