SELECT * FROM (
    SELECT symbol, timeframe, ts,
           (row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC))::INT AS rank,
           open, high, low, close, volume
    FROM clean_bars
) WHERE rank <= 500
