WITH first AS (
    SELECT symbol, timeframe, bar_time, model, arg_min_null(proba, scored_at) AS proba FROM model_scores GROUP BY ALL
)
SELECT symbol, timeframe, bar_time,
       sum(w * proba) / sum(w) AS pred_proba,
       CASE WHEN sum(w * proba) / sum(w) > 0.5 THEN 1 ELSE 0 END::INT AS pred,
       CASE WHEN sum(w * proba) / sum(w) > 0.5 THEN 'buy' ELSE 'hold' END AS signal,
       count(*)::INT AS members
FROM (
    SELECT *, CASE model WHEN 'rf' THEN 0.3 WHEN 'gb' THEN 0.3 WHEN 'xgb' THEN 0.3 WHEN 'svm' THEN 0.1
                         WHEN 'lstm' THEN 0.1 ELSE 0 END AS w
    FROM first WHERE proba IS NOT NULL
)
GROUP BY symbol, timeframe, bar_time
