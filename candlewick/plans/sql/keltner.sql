SELECT symbol, timeframe, ts,
       avg((4 * high - 2 * low + close) / 3) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS kc_high,
       avg((4 * low - 2 * high + close) / 3) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS kc_low,
       CASE WHEN row_number() OVER s > 19 THEN
           (avg((4 * high - 2 * low + close) / 3) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
            - avg((4 * low - 2 * high + close) / 3) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
           / NULLIF(avg((high + low + close) / 3) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) END AS kc_width
FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
