WITH a AS (
    SELECT *,
           max(open_time) OVER (PARTITION BY timeframe ORDER BY fetched_at, symbol, timeframe, open_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max,
           row_number() OVER (PARTITION BY symbol, timeframe, open_time
                              ORDER BY fetched_at, symbol, timeframe, open_time) AS arrival
    FROM klines
)
SELECT symbol, timeframe, epoch_ms(open_time) AS ts, open, high, low, close, volume, fetched_at
FROM a
WHERE arrival = 1 AND (before_max IS NULL OR open_time >= before_max - 86400000)
