SELECT symbol, timeframe, ts,
       close / NULLIF(lag(close) OVER s, 0) - 1 AS close_pct_change,
       open / NULLIF(lag(open) OVER s, 0) - 1 AS open_pct_change,
       volume / NULLIF(lag(volume) OVER s, 0) - 1 AS volume_pct_change,
       (high - low) / NULLIF(low, 0) AS high_low_diff,
       abs(close - open) / NULLIF(open, 0) AS close_open_diff,
       (high - close) / NULLIF(high - low, 0) AS close_to_high,
       (close - low) / NULLIF(high - low, 0) AS close_to_low
FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
