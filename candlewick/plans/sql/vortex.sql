WITH p AS (
    SELECT symbol, timeframe, ts, row_number() OVER s - 1 AS rn,
           abs(high - lag(low) OVER s) AS vp, abs(low - lag(high) OVER s) AS vn,
           greatest(high, lag(close) OVER s) - least(low, lag(close) OVER s) AS tr
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts,
       CASE WHEN rn >= 14 THEN sum(vp) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
            / NULLIF(sum(tr) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) END AS vortex_pos,
       CASE WHEN rn >= 14 THEN sum(vn) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
            / NULLIF(sum(tr) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) END AS vortex_neg
FROM p WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
