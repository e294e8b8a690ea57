WITH four AS (
    SELECT symbol, time_bucket(INTERVAL 4 HOUR, ts) AS ts, arg_max(close, ts) AS close
    FROM clean_bars WHERE timeframe IN ('15m', '1h')
    GROUP BY ALL
), banded AS (
    SELECT symbol, ts, close,
           row_number() OVER w - 1 AS rn,
           avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mid,
           stddev_pop(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd,
           lead(close) OVER w AS nxt
    FROM four
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), moved AS (
    SELECT symbol,
           CASE WHEN close < mid - 2 * sd THEN 'below' WHEN close > mid + 2 * sd THEN 'above' ELSE 'inside' END AS zone,
           nxt / close - 1 AS mv
    FROM banded WHERE rn >= 19 AND nxt IS NOT NULL
)
SELECT symbol, zone, count(*) AS bars, count(*) FILTER (WHERE mv > 0.001) AS ups,
       count(*) FILTER (WHERE mv > 0.001) / count(*) AS up_rate
FROM moved WHERE mv > 0.001 OR mv < -0.001
GROUP BY symbol, zone
