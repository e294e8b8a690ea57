SELECT symbol, timeframe, ts, open, high, low, close, volume FROM clean_bars
WHERE ts BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-15 00:00:00'
