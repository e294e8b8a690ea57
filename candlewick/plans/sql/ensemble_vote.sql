WITH cur AS (
    SELECT symbol, timeframe, bar_time, model, arg_max_null(proba, scored_at) AS proba
    FROM model_scores GROUP BY ALL
), bars AS (
    SELECT symbol, timeframe, count(DISTINCT bar_time) AS n_bars FROM cur GROUP BY ALL
), mem AS (
    SELECT symbol, timeframe, model, count(*) AS n_scored FROM cur WHERE proba IS NOT NULL GROUP BY ALL
), flags AS (
    SELECT symbol, timeframe, bool_or(model = 'svm') AS has_svm, bool_or(model = 'lstm') AS has_lstm
    FROM mem GROUP BY ALL
), w AS (
    SELECT m.*, b.n_bars,
           CASE m.model WHEN 'rf' THEN CASE WHEN f.has_svm THEN 0.3 ELSE 0.4 END
                        WHEN 'gb' THEN 0.3 WHEN 'xgb' THEN 0.3 WHEN 'svm' THEN 0.1 WHEN 'lstm' THEN 0.3 ELSE 0 END
           * CASE WHEN f.has_lstm AND m.model IN ('rf', 'gb', 'xgb', 'svm')
                  THEN 0.7 / ((CASE WHEN f.has_svm THEN 0.3 ELSE 0.4 END) + 0.3 + 0.3 + 0.1) ELSE 1 END AS w
    FROM mem m JOIN flags f USING (symbol, timeframe) JOIN bars b USING (symbol, timeframe)
), den AS (
    SELECT symbol, timeframe, sum(w * n_scored / n_bars) AS den FROM w GROUP BY ALL
), num AS (
    SELECT c.symbol, c.timeframe, c.bar_time, sum(w.w * c.proba) AS num
    FROM cur c JOIN w USING (symbol, timeframe, model) WHERE c.proba IS NOT NULL GROUP BY ALL
), v AS (
    SELECT b.symbol, b.timeframe, b.bar_time, coalesce(num.num / NULLIF(den.den, 0), 0) AS pred_proba
    FROM (SELECT DISTINCT symbol, timeframe, bar_time FROM cur) b
    LEFT JOIN num USING (symbol, timeframe, bar_time) LEFT JOIN den USING (symbol, timeframe)
)
SELECT symbol, timeframe, bar_time, pred_proba, CASE WHEN pred_proba > 0.5 THEN 1 ELSE 0 END::INT AS pred,
       CASE WHEN pred_proba > 0.5 THEN 'buy' ELSE 'hold' END AS signal
FROM v
