-- Valid final klines: latest snapshot per bar, validated, volume cleaned.
SELECT symbol, timeframe, epoch_ms(open_time) AS ts, open, high, low, close,
       CASE WHEN isfinite(volume) AND volume >= 0 THEN volume END AS volume,
       venue_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY fetched_at DESC) AS rn
    FROM klines
) k
WHERE rn = 1
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND high >= greatest(open, close, low) AND low <= least(open, close)
