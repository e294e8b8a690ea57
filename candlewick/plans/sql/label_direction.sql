SELECT symbol, timeframe, ts,
       CASE WHEN lead(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts) > close THEN 1 ELSE 0 END::INT AS target
FROM clean_bars
