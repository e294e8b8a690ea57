WITH d AS (
    SELECT symbol, timeframe, ts,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol, timeframe ORDER BY ts)))
           // (CASE timeframe WHEN '15m' THEN 900 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400
                              WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '30m' THEN 1800 END::BIGINT * 1000000) - 1 AS missed
    FROM clean_bars
)
SELECT symbol, timeframe, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(missed), 0)::BIGINT AS missing, count(*) FILTER (WHERE missed > 0) AS gaps,
       coalesce(max(missed), 0)::BIGINT AS longest_gap
FROM d GROUP BY symbol, timeframe
