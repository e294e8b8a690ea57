WITH d AS (SELECT DISTINCT ON (run_id) * FROM run_log), r AS (
    SELECT *, (row_number() OVER (PARTITION BY pair ORDER BY profit_pct DESC, run_id ASC))::INT AS rank FROM d
)
SELECT pair, rank, run_id, timeframe, profit_pct, win_rate, total_trades FROM r WHERE rank <= 3
