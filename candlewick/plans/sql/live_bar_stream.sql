WITH d AS (
    SELECT DISTINCT ON (venue_id, trade_id) *, time_bucket(INTERVAL 1 HOUR, ts::TIMESTAMP) AS bucket FROM ticks
    WHERE price IS NOT NULL AND isfinite(price) AND price > 0 AND qty IS NOT NULL AND qty > 0
)
SELECT symbol, bucket AS ts,
       arg_min(price, (ts, trade_id, venue_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id, venue_id)) AS close, sum(qty) AS volume, count(*) AS trades
FROM d WHERE recv_ts::TIMESTAMP < bucket + INTERVAL 2 HOUR
GROUP BY symbol, bucket
