WITH w AS (
    SELECT symbol, timeframe, ts, close,
           row_number() OVER s - 1 AS rn,
           max(high) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS hh,
           min(low) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ll
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
), k AS (
    SELECT *, CASE WHEN rn >= 13 THEN 100 * (close - ll) / NULLIF(hh - ll, 0) END AS stoch_k FROM w
)
SELECT symbol, timeframe, ts, stoch_k,
       CASE WHEN count(stoch_k) OVER (s ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(stoch_k) OVER (s ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_d
FROM k WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
