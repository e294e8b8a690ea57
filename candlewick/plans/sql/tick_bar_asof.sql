WITH p AS (
    SELECT DISTINCT ON (venue_id, trade_id) venue_id, trade_id, symbol, ts::TIMESTAMP AS ts, price FROM ticks
    WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT p.venue_id, p.trade_id, p.symbol, p.ts, p.price, b.ts AS bar_ts, b.close AS bar_close,
       p.price / b.close - 1 AS premium
FROM p ASOF LEFT JOIN clean_bars b ON p.symbol = b.symbol AND p.ts >= b.ts
