WITH l AS (
    SELECT symbol, timeframe, ts, open AS o, high AS h, low AS l, close AS c, abs(close - open) AS body,
           lag(open) OVER s AS o1, lag(close) OVER s AS c1, lag(open, 2) OVER s AS o2, lag(close, 2) OVER s AS c2
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts,
       CASE WHEN h <> l AND body / (h - l) < 0.1 THEN 1 ELSE 0 END::INT AS doji,
       CASE WHEN (l < o AND l < c AND (h - c < 0.3 * body OR h - o < 0.3 * body) AND c > o AND o - l > 2 * body)
                 OR (o > c AND c - l > 2 * body) THEN 1 ELSE 0 END::INT AS hammer,
       CASE WHEN c > o AND o1 > c1 AND c > o1 AND o < c1 THEN 1 ELSE 0 END::INT AS engulfing,
       CASE WHEN c2 < o2 AND abs(c1 - o1) < 0.3 * abs(c2 - o2) AND c > o AND c > (o2 + c2) / 2 THEN 1 ELSE 0 END::INT
           AS morning_star
FROM l
