SELECT symbol, timeframe, ts,
       1e8 * ((high - lag(high) OVER s) + (low - lag(low) OVER s)) * (high - low) / NULLIF(2 * volume, 0) AS eom
FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
