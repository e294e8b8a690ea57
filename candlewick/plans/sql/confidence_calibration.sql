WITH first AS (
    SELECT symbol, timeframe, bar_time, model, arg_min_null(proba, scored_at) AS proba FROM model_scores GROUP BY ALL
), weighted AS (
    SELECT *, CASE WHEN model IN ('rf', 'gb', 'xgb') THEN 0.3 WHEN model IN ('svm', 'lstm') THEN 0.1 ELSE 0 END AS w
    FROM first WHERE proba IS NOT NULL
), judged AS (
    SELECT symbol, timeframe, bar_time, model, proba FROM weighted
    UNION ALL
    SELECT symbol, timeframe, bar_time, 'ensemble', sum(w * proba) / sum(w) FROM weighted GROUP BY symbol, timeframe, bar_time
), outcome AS (
    SELECT symbol, timeframe, ts AS bar_time, close, lead(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS next_close
    FROM clean_bars
)
SELECT model, timeframe, least(floor(10 * round(proba, 9)), 9)::INT AS bucket, count(*) AS scores, avg(proba) AS mean_proba,
       avg((next_close > close)::INT) AS rise_rate, avg(next_close / close - 1) AS mean_return
FROM judged JOIN outcome USING (symbol, timeframe, bar_time)
WHERE next_close IS NOT NULL AND proba BETWEEN 0 AND 1
GROUP BY ALL
