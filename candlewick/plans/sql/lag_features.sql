SELECT symbol, timeframe, ts,
       lag(close, 1) OVER s AS close_lag_1, lag(close, 2) OVER s AS close_lag_2,
       lag(close, 3) OVER s AS close_lag_3, lag(close, 5) OVER s AS close_lag_5,
       lag(close, 1) OVER s / lag(close, 2) OVER s - 1 AS close_pct_lag_1,
       lag(close, 2) OVER s / lag(close, 3) OVER s - 1 AS close_pct_lag_2,
       lag(close, 3) OVER s / lag(close, 4) OVER s - 1 AS close_pct_lag_3,
       lag(close, 5) OVER s / lag(close, 6) OVER s - 1 AS close_pct_lag_5,
       lag(volume, 1) OVER s AS volume_lag_1, lag(volume, 2) OVER s AS volume_lag_2,
       lag(volume, 3) OVER s AS volume_lag_3, lag(volume, 5) OVER s AS volume_lag_5,
       close / lag(close, 2) OVER s - 1 AS return_2, close / lag(close, 3) OVER s - 1 AS return_3,
       close / lag(close, 5) OVER s - 1 AS return_5, close / lag(close, 10) OVER s - 1 AS return_10
FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
