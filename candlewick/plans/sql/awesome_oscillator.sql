SELECT symbol, timeframe, ts,
       CASE WHEN row_number() OVER s > 33 THEN
           avg((high + low) / 2) OVER (s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
           - avg((high + low) / 2) OVER (s ROWS BETWEEN 33 PRECEDING AND CURRENT ROW) END AS awesome_osc
FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
