WITH m AS (
    SELECT symbol, timeframe, ts,
           CASE WHEN row_number() OVER s > 8 THEN (max(high) OVER (s ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)
                + min(low) OVER (s ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)) / 2 END AS ichimoku_conv,
           CASE WHEN row_number() OVER s > 25 THEN (max(high) OVER (s ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)
                + min(low) OVER (s ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)) / 2 END AS ichimoku_base,
           (max(high) OVER (s ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
                + min(low) OVER (s ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)) / 2 AS ichimoku_b
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts, (ichimoku_conv + ichimoku_base) / 2 AS ichimoku_a, ichimoku_b, ichimoku_base,
       ichimoku_conv
FROM m
