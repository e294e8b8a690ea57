WITH f AS (
    SELECT symbol, timeframe, ts,
           CASE WHEN volume < lag(volume) OVER s THEN close / lag(close) OVER s ELSE 1.0 END AS factor
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts,
       1000 * product(factor) OVER (PARTITION BY symbol, timeframe ORDER BY ts ROWS UNBOUNDED PRECEDING) AS nvi
FROM f
