WITH p AS (
    SELECT symbol, timeframe, ts, high, low, close, lag(close) OVER s AS pc
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
), b AS (
    SELECT *, CASE WHEN pc IS NOT NULL THEN close - least(low, pc) END AS bp,
           CASE WHEN pc IS NOT NULL THEN greatest(high, pc) - least(low, pc) END AS tr FROM p
), a AS (
    SELECT symbol, timeframe, ts,
           CASE WHEN count(tr) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                THEN sum(bp) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                     / NULLIF(sum(tr) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) END AS a7,
           CASE WHEN count(tr) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
                THEN sum(bp) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                     / NULLIF(sum(tr) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) END AS a14,
           CASE WHEN count(tr) OVER (s ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28
                THEN sum(bp) OVER (s ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
                     / NULLIF(sum(tr) OVER (s ROWS BETWEEN 27 PRECEDING AND CURRENT ROW), 0) END AS a28
    FROM b WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts, 100 * (4 * a7 + 2 * a14 + a28) / 7 AS ultimate_osc FROM a
