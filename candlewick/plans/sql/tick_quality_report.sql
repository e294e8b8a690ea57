WITH r AS (
    SELECT venue_id, symbol, count(*) AS rows FROM ticks GROUP BY ALL
), d AS (
    SELECT DISTINCT ON (venue_id, trade_id) * FROM ticks
)
SELECT d.venue_id, d.symbol, any_value(r.rows) AS rows, any_value(r.rows) - count(*) AS replays,
       count(*) FILTER (WHERE price IS NULL OR NOT isfinite(price) OR price <= 0) AS bad_price,
       count(*) FILTER (WHERE qty IS NULL) AS null_qty,
       count(*) FILTER (WHERE side IS NULL) AS null_side,
       count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 60000000) AS late,
       max((epoch_us(recv_ts) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM d JOIN r USING (venue_id, symbol)
GROUP BY d.venue_id, d.symbol
