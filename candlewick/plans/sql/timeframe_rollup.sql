WITH m AS (
    SELECT b.*, h.tf, h.secs FROM clean_bars b
    JOIN (VALUES ('15m', '1h', 3600), ('15m', '4h', 14400), ('1h', '4h', 14400), ('1h', '1d', 86400),
                 ('4h', '1d', 86400)) AS h(base, tf, secs) ON b.timeframe = h.base
)
SELECT symbol, tf AS timeframe, to_timestamp((epoch(ts)::BIGINT // secs) * secs)::TIMESTAMP AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM m GROUP BY symbol, tf, secs, to_timestamp((epoch(ts)::BIGINT // secs) * secs)
