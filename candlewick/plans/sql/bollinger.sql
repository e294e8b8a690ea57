WITH b AS (
    SELECT symbol, timeframe, ts, close,
           CASE WHEN row_number() OVER s > 19 THEN avg(close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS mid,
           CASE WHEN row_number() OVER s > 19 THEN stddev_pop(close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts, mid + 2 * sd AS bb_high, mid - 2 * sd AS bb_low, mid AS bb_mid,
       (4 * sd) / NULLIF(mid, 0) AS bb_width,
       CASE WHEN sd <> 0 THEN (close - (mid - 2 * sd)) / (4 * sd) END AS bb_pct
FROM b
