WITH d AS (
    SELECT symbol, timeframe, ts,
           CASE WHEN row_number() OVER s > 19 THEN max(high) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS dc_high,
           CASE WHEN row_number() OVER s > 19 THEN min(low) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS dc_low
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts, dc_high, dc_low, (dc_high + dc_low) / 2 AS dc_mid FROM d
