WITH m AS (
    SELECT *,
           avg(open) OVER w AS mo, stddev_pop(open) OVER w AS so, avg(high) OVER w AS mh, stddev_pop(high) OVER w AS sh,
           avg(low) OVER w AS ml, stddev_pop(low) OVER w AS sl, avg(close) OVER w AS mc, stddev_pop(close) OVER w AS sc,
           avg(volume) OVER w AS mv, stddev_pop(volume) OVER w AS sv
    FROM clean_bars WINDOW w AS (PARTITION BY symbol, timeframe)
)
SELECT symbol, timeframe, ts,
       CASE WHEN open IS NULL THEN NULL WHEN so = 0 THEN 0 ELSE (open - mo) / so END AS z_open,
       CASE WHEN high IS NULL THEN NULL WHEN sh = 0 THEN 0 ELSE (high - mh) / sh END AS z_high,
       CASE WHEN low IS NULL THEN NULL WHEN sl = 0 THEN 0 ELSE (low - ml) / sl END AS z_low,
       CASE WHEN close IS NULL THEN NULL WHEN sc = 0 THEN 0 ELSE (close - mc) / sc END AS z_close,
       CASE WHEN volume IS NULL THEN NULL WHEN sv = 0 THEN 0 ELSE (volume - mv) / sv END AS z_volume
FROM m
