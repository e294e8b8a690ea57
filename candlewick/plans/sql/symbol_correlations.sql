WITH bars AS (
    SELECT symbol, epoch_ms(epoch_ms(ts) // 14400000 * 14400000) AS start, arg_max(close, ts) AS close
    FROM clean_bars WHERE timeframe IN ('15m', '1h', '4h') GROUP BY ALL
), returns AS (
    SELECT symbol, start, CASE WHEN start - lag(start) OVER w = INTERVAL 4 HOUR THEN close / lag(close) OVER w - 1 END AS x
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY start)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS bars,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM returns a JOIN returns b ON a.start = b.start AND a.symbol < b.symbol
WHERE a.x IS NOT NULL AND b.x IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
